-- Songs: one row per non-null track id, values of its newest entry
-- (latest fetched_at, then higher page_uid, then lower array position).
WITH e AS (
  SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item
  FROM playlist_pages
), d AS (
  SELECT *, regexp_replace(item.added_at, '^\s+|\s+$', '', 'g') AS t FROM e
)
SELECT item.track.id AS song_id, item.track.name AS song_name, item.track.duration_ms AS duration_ms,
       item.track.external_urls.web AS url, item.track.popularity AS popularity,
       CASE WHEN regexp_matches(t, '^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$')
                 AND regexp_extract(t, '^(\d{4})', 1) <> '0000'
            THEN try_cast(regexp_extract(t, '^(\d{4})', 1) || '-' ||
                          lpad(coalesce(nullif(regexp_extract(t, '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
                          lpad(coalesce(nullif(regexp_extract(t, '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE)
       END AS song_added,
       item.track.album.id AS album_id,
       item.track.artists[1].id AS artist_id
FROM d
WHERE item.track.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1
