-- Song ids that would break the songs primary key.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
b AS (SELECT item.track.id AS song_id, count(*) AS n_rows FROM e GROUP BY item.track.id)
SELECT b.song_id, b.n_rows, coalesce(k.song_id IS NOT NULL, false) AS already_loaded
FROM b LEFT JOIN (SELECT DISTINCT song_id FROM known_songs) k ON k.song_id = b.song_id
WHERE b.song_id IS NULL OR b.n_rows > 1 OR k.song_id IS NOT NULL
