-- Served songs no fetched page mentions any more.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT song_id, song_name, album_id, artist_id FROM known_songs
WHERE song_id NOT IN (SELECT item.track.id FROM e WHERE item.track.id IS NOT NULL)
