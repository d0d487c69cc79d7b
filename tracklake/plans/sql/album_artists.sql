-- Albums linked to the artists credited first on their tracks.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT item.track.album.id AS album_id, item.track.artists[1].id AS artist_id, count(*) AS n_entries,
       count(DISTINCT item.track.id) AS n_songs
FROM e WHERE item.track.album.id IS NOT NULL AND item.track.artists[1].id IS NOT NULL GROUP BY 1, 2
