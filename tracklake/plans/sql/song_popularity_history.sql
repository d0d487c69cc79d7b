-- Daily (UTC) popularity range of every song.
WITH e AS (SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT item.track.id AS song_id, timezone('UTC', fetched_at)::DATE AS day, min(item.track.popularity) AS min_pop,
       max(item.track.popularity) AS max_pop, avg(item.track.popularity)::DOUBLE AS avg_pop, count(*) AS n_obs
FROM e WHERE item.track.id IS NOT NULL AND item.track.popularity IS NOT NULL GROUP BY 1, 2
