-- Serving songs merged with each song's newest fetched values.
WITH e AS (SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
n AS (SELECT item.track.id AS song_id, item.track.name AS song_name, item.track.duration_ms AS duration_ms,
             item.track.external_urls.web AS url, item.track.popularity AS popularity, CASE WHEN regexp_full_match(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END AS song_added,
             item.track.album.id AS album_id, item.track.artists[1].id AS artist_id
      FROM e WHERE item.track.id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1)
SELECT coalesce(n.song_id, k.song_id) AS song_id,
       CASE WHEN n.song_id IS NULL THEN k.song_name ELSE n.song_name END AS song_name,
       CASE WHEN n.song_id IS NULL THEN k.duration_ms ELSE n.duration_ms END AS duration_ms,
       CASE WHEN n.song_id IS NULL THEN k.url ELSE n.url END AS url,
       CASE WHEN n.song_id IS NULL THEN k.popularity ELSE n.popularity END AS popularity,
       CASE WHEN n.song_id IS NULL THEN k.song_added ELSE n.song_added END AS song_added,
       CASE WHEN n.song_id IS NULL THEN k.album_id ELSE n.album_id END AS album_id,
       CASE WHEN n.song_id IS NULL THEN k.artist_id ELSE n.artist_id END AS artist_id,
       CASE WHEN n.song_id IS NULL THEN 'kept'
            WHEN k.song_id IS NULL THEN 'inserted'
            WHEN (k.song_name, k.duration_ms, k.url, k.popularity, k.song_added, k.album_id, k.artist_id)
                 IS NOT DISTINCT FROM (n.song_name, n.duration_ms, n.url, n.popularity, n.song_added, n.album_id, n.artist_id)
            THEN 'kept' ELSE 'updated' END AS action
FROM known_songs k FULL OUTER JOIN n ON k.song_id = n.song_id
