-- Pairs of artists credited together on the same entry.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
i AS (SELECT row_number() OVER () AS k, item.track.id AS song_id,
             list_distinct(list_filter(list_transform(item.track.artists, lambda x: x.id), lambda x: x IS NOT NULL)) AS ids FROM e),
u AS (SELECT k, song_id, unnest(ids) AS a FROM i)
SELECT x.a AS artist_a, y.a AS artist_b, count(DISTINCT x.song_id) AS n_songs, count(*) AS n_items
FROM u x JOIN u y ON x.k = y.k AND x.a < y.a GROUP BY 1, 2
