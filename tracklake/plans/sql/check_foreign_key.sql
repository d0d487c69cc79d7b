-- Song references to albums or artists not yet served.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
s AS (SELECT item.track.id AS song_id, item.track.album.id AS album_id, item.track.artists[1].id AS artist_id
      FROM e WHERE item.track.id IS NOT NULL)
SELECT DISTINCT song_id, 'album_id' AS ref_column, album_id AS missing_id FROM s
WHERE album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM known_albums)
UNION
SELECT DISTINCT song_id, 'artist_id', artist_id FROM s
WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM known_artists)
