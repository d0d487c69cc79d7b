-- Pages, items and playlists fetched per UTC hour.
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', fetched_at))) AS window_start, count(*) AS n_pages, coalesce(sum(coalesce(len(items), 0)), 0) AS n_items,
       count(DISTINCT playlist_id) AS n_playlists
FROM playlist_pages GROUP BY 1
