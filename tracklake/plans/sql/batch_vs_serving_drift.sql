-- Served songs whose newest fetched values differ, column by column.
WITH e AS (SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
n AS (SELECT item.track.id AS song_id, item.track.name AS song_name, item.track.duration_ms AS duration_ms,
             item.track.external_urls.web AS url, item.track.popularity AS popularity, CASE WHEN regexp_full_match(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END AS song_added,
             item.track.album.id AS album_id, item.track.artists[1].id AS artist_id
      FROM e WHERE item.track.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1),
k AS (SELECT song_id, song_name, duration_ms::VARCHAR AS duration_ms, url, popularity::VARCHAR AS popularity,
             strftime(song_added, '%Y-%m-%d') AS song_added, album_id, artist_id FROM known_songs),
m AS (SELECT song_id, song_name, duration_ms::VARCHAR AS duration_ms, url, popularity::VARCHAR AS popularity,
             strftime(song_added, '%Y-%m-%d') AS song_added, album_id, artist_id FROM n),
ku AS (SELECT * FROM k UNPIVOT INCLUDE NULLS (known_value FOR column_name IN (song_name, duration_ms, url, popularity, song_added, album_id, artist_id))),
mu AS (SELECT * FROM m UNPIVOT INCLUDE NULLS (new_value FOR column_name IN (song_name, duration_ms, url, popularity, song_added, album_id, artist_id)))
SELECT song_id, column_name, known_value, new_value FROM ku JOIN mu USING (song_id, column_name)
WHERE known_value IS DISTINCT FROM new_value
