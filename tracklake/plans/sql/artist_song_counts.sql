-- Per credited artist: songs led, songs appeared on, playlists reached.
WITH e AS (SELECT page_uid, playlist_id, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
c AS (SELECT playlist_id, fetched_at, item, item.track.id AS song_id, item.track.artists[1].id AS lead_id,
             unnest(item.track.artists) AS a FROM e)
SELECT a.id AS artist_id, count(DISTINCT CASE WHEN a.id = lead_id THEN song_id END) AS n_lead,
       count(DISTINCT song_id) AS n_any, count(DISTINCT playlist_id) AS n_playlists
FROM c WHERE a.id IS NOT NULL GROUP BY a.id
