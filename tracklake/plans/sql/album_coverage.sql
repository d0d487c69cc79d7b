-- Distinct tracks seen per album against its reported track count.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
a AS (SELECT item.track.album.id AS album_id, max(item.track.album.total_tracks) AS total_tracks,
             count(DISTINCT item.track.id) AS n_songs FROM e WHERE item.track.album.id IS NOT NULL GROUP BY 1)
SELECT album_id, total_tracks, n_songs, CASE WHEN total_tracks <> 0 THEN n_songs / total_tracks END::DOUBLE AS coverage FROM a
