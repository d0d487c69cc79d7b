-- Versioned popularity history with validity intervals.
WITH e AS (SELECT page_uid, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
o AS (SELECT item.track.id AS song_id, item.track.popularity AS popularity, fetched_at, page_uid, pos
      FROM e WHERE item.track.id IS NOT NULL AND item.track.popularity IS NOT NULL),
f AS (SELECT *, coalesce(lag(popularity) OVER w <> popularity, true) AS starts FROM o
      WINDOW w AS (PARTITION BY song_id ORDER BY fetched_at, page_uid, pos)),
v AS (SELECT *, sum(starts::INTEGER) OVER (PARTITION BY song_id ORDER BY fetched_at, page_uid, pos ROWS UNBOUNDED PRECEDING) AS version FROM f)
SELECT song_id, version::INTEGER AS version, popularity, fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY song_id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY song_id ORDER BY version) IS NULL AS is_current
FROM v WHERE starts
