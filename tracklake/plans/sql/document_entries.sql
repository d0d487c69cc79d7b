-- One row per entry of every valid landed document (JSON object with an items array or null).
WITH v AS (SELECT doc_uid, trim(body, E' \t\n\r') AS b FROM landed_documents WHERE json_valid(trim(body, E' \t\n\r'))),
d AS (SELECT doc_uid, b FROM v WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') IN ('ARRAY', 'NULL')),
e AS (SELECT doc_uid, unnest(json_extract(b, '$.items[*]')) AS item,
             generate_subscripts(json_extract(b, '$.items[*]'), 1) - 1 AS pos FROM d)
SELECT doc_uid, pos::INTEGER AS pos, json_extract_string(item, '$.track.id') AS song_id,
       json_extract_string(item, '$.track.album.id') AS album_id,
       json_extract_string(item, '$.track.artists[0].id') AS artist_id,
       json_extract_string(item, '$.added_at') AS added_at
FROM e
