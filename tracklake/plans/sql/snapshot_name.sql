-- Snapshot name of each run from its earliest fetch time in UTC.
SELECT run_id, min(fetched_at) AS fetched_at,
       'playlist_' || strftime(timezone('UTC', min(fetched_at)), '%Y%m%d_%H%M%S') || '.json' AS snapshot
FROM playlist_pages GROUP BY run_id
