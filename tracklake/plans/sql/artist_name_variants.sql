-- Artist ids seen under at least two exact spellings in credits and the serving table.
WITH e AS (SELECT unnest(items) AS item FROM playlist_pages),
c AS (SELECT unnest(item.track.artists) AS a FROM e),
n AS (
  SELECT DISTINCT artist_id, name FROM (
    SELECT a.id AS artist_id, a.name AS name FROM c
    UNION ALL
    SELECT artist_id, artist_name FROM known_artists
  ) WHERE artist_id IS NOT NULL AND name IS NOT NULL
)
SELECT artist_id, count(*)::INTEGER AS n_names,
       count(DISTINCT lower(regexp_replace(name, '^[\s\x{0B}\x{85}\p{Z}]+|[\s\x{0B}\x{85}\p{Z}]+$', '', 'g')))::INTEGER AS n_folded,
       list_sort(list(name)) AS names
FROM n GROUP BY artist_id HAVING count(*) >= 2
