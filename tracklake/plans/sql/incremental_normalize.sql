-- Key sets of the artists, albums and songs of all valid landed documents.
WITH v AS (SELECT trim(body, E' \t\n\r') AS b FROM landed_documents WHERE json_valid(trim(body, E' \t\n\r'))),
d AS (SELECT b FROM v WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') IN ('ARRAY', 'NULL')),
e AS (SELECT unnest(json_extract(b, '$.items[*]')) AS item FROM d),
c AS (SELECT unnest(json_extract(item, '$.track.artists[*]')) AS a FROM e)
SELECT DISTINCT 'song' AS table_name, json_extract_string(item, '$.track.id') AS row_key FROM e
WHERE json_extract_string(item, '$.track.id') IS NOT NULL
UNION
SELECT DISTINCT 'album', json_extract_string(item, '$.track.album.id') FROM e
UNION
SELECT DISTINCT 'artist', json_extract_string(a, '$.id') FROM c WHERE json_extract_string(a, '$.id') IS NOT NULL
