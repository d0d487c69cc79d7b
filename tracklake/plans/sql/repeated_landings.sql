-- Paths landed more than once; collisions when the bodies differ.
SELECT path, count(*) AS n_copies, count(DISTINCT body) AS n_bodies, count(DISTINCT body) > 1 AS collision,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_documents GROUP BY path HAVING count(*) >= 2
