-- Top 100 artists by distinct playlists crediting them.
WITH e AS (SELECT page_uid, playlist_id, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
c AS (SELECT playlist_id, fetched_at, item, item.track.id AS song_id, item.track.artists[1].id AS lead_id,
             unnest(item.track.artists) AS a FROM e), r AS (SELECT a.id AS artist_id, count(DISTINCT playlist_id) AS n_playlists FROM c WHERE a.id IS NOT NULL GROUP BY a.id)
SELECT rank, artist_id, n_playlists FROM (
  SELECT row_number() OVER (ORDER BY n_playlists DESC, artist_id) AS rank, artist_id, n_playlists FROM r
) WHERE rank <= 100
