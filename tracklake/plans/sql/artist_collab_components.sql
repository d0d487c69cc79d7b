-- Connected components of the co-credit graph: every credited artist with the smallest artist id
-- it can reach through shared entries, and the size of its component.
WITH RECURSIVE e AS (SELECT unnest(items) AS item FROM playlist_pages),
ids AS (SELECT list_distinct(list_filter(list_transform(item.track.artists, lambda x: x.id), lambda x: x IS NOT NULL)) AS ids FROM e),
v AS (SELECT DISTINCT unnest(ids) AS id FROM ids),
u AS (SELECT row_number() OVER () AS k, ids FROM ids WHERE len(ids) >= 2),
m AS (SELECT k, unnest(ids) AS id FROM u),
edges AS (SELECT DISTINCT x.id AS src, y.id AS dst FROM m x JOIN m y ON x.k = y.k AND x.id <> y.id),
walk(start, node) AS (
  SELECT id, id FROM v
  UNION
  SELECT w.start, edges.dst FROM walk w JOIN edges ON edges.src = w.node
)
SELECT start AS artist_id, min(node) AS component, count(*) AS component_size FROM walk GROUP BY start
