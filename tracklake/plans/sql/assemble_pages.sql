-- Every fetch run's entries in order, numbered from 0 without gaps.
WITH c AS (
  SELECT *, count(*) OVER (PARTITION BY run_id, page_no) AS copies,
         row_number() OVER (PARTITION BY run_id, page_no
                            ORDER BY items IS NULL, CASE WHEN items IS NOT NULL THEN fetched_at END NULLS LAST, page_uid) AS rn
  FROM playlist_pages
), p AS (
  SELECT run_id, page_no, playlist_id, page_uid, fetched_at, next, items IS NOT NULL AS readable,
         CASE WHEN items IS NOT NULL THEN len(items) END AS n_items, copies
  FROM c WHERE rn = 1
), r AS (
  SELECT run_id, max(playlist_id) AS playlist_id, greatest(1, (coalesce(max(total), 0) + 99) // 100) AS expected_pages,
         min(fetched_at) AS first_fetched_at, count(*) - count(DISTINCT page_no) AS retried_rows
  FROM playlist_pages GROUP BY run_id
), audit AS (
  SELECT r.run_id, r.playlist_id, r.expected_pages,
         r.expected_pages - count(*) FILTER (WHERE p.readable AND p.page_no >= 0 AND p.page_no < r.expected_pages) AS missing_pages,
         r.retried_rows,
         count(*) FILTER (WHERE (p.next IS NULL AND p.page_no < r.expected_pages - 1)
                             OR (p.next IS NOT NULL AND p.page_no = r.expected_pages - 1)) AS bad_next,
         r.first_fetched_at,
         coalesce(sum(p.n_items) FILTER (WHERE p.readable), 0) AS n_items
  FROM r JOIN p USING (run_id)
  GROUP BY r.run_id, r.playlist_id, r.expected_pages, r.retried_rows, r.first_fetched_at
), latest AS (
  SELECT playlist_id, run_id, first_fetched_at, n_items FROM audit WHERE missing_pages = 0
  QUALIFY row_number() OVER (PARTITION BY playlist_id ORDER BY first_fetched_at DESC, run_id DESC) = 1
), chosen AS (
  SELECT p.run_id, p.playlist_id, p.page_no, p.page_uid,
         coalesce(sum(p.n_items) OVER (PARTITION BY p.run_id ORDER BY p.page_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS "offset"
  FROM p WHERE p.readable
)
SELECT ch.run_id, (ch."offset" + e.pos)::bigint AS entry_no, ch.playlist_id, ch.page_uid, e.pos::int AS pos,
       e.item.track.id AS song_id, a.missing_pages = 0 AS complete
FROM chosen ch JOIN audit a USING (run_id)
JOIN (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages) e USING (page_uid)
