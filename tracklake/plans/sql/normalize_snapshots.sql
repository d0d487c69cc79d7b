-- Artists, albums and songs of all valid landed documents, tagged, with the names of each key's
-- newest entry (latest landed_at, then higher doc_uid, lower position, lower credit position).
WITH v AS (SELECT doc_uid, landed_at, trim(body, E' \t\n\r') AS b FROM landed_documents WHERE json_valid(trim(body, E' \t\n\r'))),
d AS (SELECT doc_uid, landed_at, b FROM v WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') IN ('ARRAY', 'NULL')),
e AS (SELECT doc_uid, landed_at, unnest(json_extract(b, '$.items[*]')) AS item,
             generate_subscripts(json_extract(b, '$.items[*]'), 1) - 1 AS pos FROM d),
c AS (SELECT doc_uid, landed_at, pos, unnest(json_extract(item, '$.track.artists[*]')) AS a,
             generate_subscripts(json_extract(item, '$.track.artists[*]'), 1) - 1 AS artist_pos FROM e),
songs AS (
  SELECT 'song' AS table_name, json_extract_string(item, '$.track.id') AS row_key, json_extract_string(item, '$.track.name') AS name
  FROM e WHERE json_extract_string(item, '$.track.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.track.id') ORDER BY landed_at DESC, doc_uid DESC, pos) = 1
), albums AS (
  SELECT 'album', json_extract_string(item, '$.track.album.id'), json_extract_string(item, '$.track.album.name')
  FROM e
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.track.album.id') ORDER BY landed_at DESC, doc_uid DESC, pos) = 1
), artists AS (
  SELECT 'artist', json_extract_string(a, '$.id'), json_extract_string(a, '$.name')
  FROM c WHERE json_extract_string(a, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.id') ORDER BY landed_at DESC, doc_uid DESC, pos, artist_pos) = 1
)
SELECT * FROM songs UNION ALL SELECT * FROM albums UNION ALL SELECT * FROM artists
