-- Every credit of every entry; entries without credits keep one empty row.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
c AS (SELECT page_uid, pos, item.track.id AS song_id, unnest(range(len(item.track.artists))) AS artist_pos,
             unnest(item.track.artists) AS a FROM e)
SELECT page_uid, pos, artist_pos, song_id, a.id AS artist_id, a.name AS artist_name FROM c
UNION ALL
SELECT page_uid, pos, NULL, item.track.id, NULL, NULL FROM e WHERE coalesce(len(item.track.artists), 0) = 0
