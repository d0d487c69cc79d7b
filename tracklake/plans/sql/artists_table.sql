-- Artists: one row per non-null credited artist id, values of its newest credit
-- (latest fetched_at, higher page_uid, lower array position, lower credit position).
WITH e AS (
  SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item
  FROM playlist_pages
), c AS (
  SELECT page_uid, fetched_at, pos, unnest(range(len(item.track.artists))) AS artist_pos,
         unnest(item.track.artists) AS artist
  FROM e
)
SELECT artist.id AS artist_id, artist.name AS artist_name, artist.external_urls.web AS external_url
FROM c
WHERE artist.id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY artist.id ORDER BY fetched_at DESC, page_uid DESC, pos, artist_pos) = 1
