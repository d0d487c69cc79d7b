-- Albums: one row per album id (one for entries without an id), values of its newest entry.
WITH e AS (
  SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item
  FROM playlist_pages
), d AS (
  SELECT *, regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g') AS t FROM e
)
SELECT item.track.album.id AS album_id, item.track.album.name AS album_name,
       CASE WHEN regexp_matches(t, '^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?$')
                 AND regexp_extract(t, '^(\d{4})', 1) <> '0000'
            THEN try_cast(regexp_extract(t, '^(\d{4})', 1) || '-' ||
                          lpad(coalesce(nullif(regexp_extract(t, '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
                          lpad(coalesce(nullif(regexp_extract(t, '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE)
       END AS release_date,
       item.track.album.total_tracks AS total_tracks,
       item.track.album.external_urls.web AS url
FROM d
QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1
