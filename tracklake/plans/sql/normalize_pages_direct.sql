-- Artists, albums and songs of every fetched page entry, tagged, with the names of each key's
-- newest entry (latest fetched_at, then higher page_uid, lower position, lower credit position).
WITH e AS (
  SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages
), c AS (
  SELECT page_uid, fetched_at, pos, unnest(range(len(item.track.artists))) AS artist_pos, unnest(item.track.artists) AS a FROM e
), songs AS (
  SELECT 'song' AS table_name, item.track.id AS row_key, item.track.name AS name FROM e WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1
), albums AS (
  SELECT 'album', item.track.album.id, item.track.album.name FROM e
  QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY fetched_at DESC, page_uid DESC, pos) = 1
), artists AS (
  SELECT 'artist', a.id, a.name FROM c WHERE a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY fetched_at DESC, page_uid DESC, pos, artist_pos) = 1
)
SELECT * FROM songs UNION ALL SELECT * FROM albums UNION ALL SELECT * FROM artists
