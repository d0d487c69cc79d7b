-- Outcome of every normalized batch row when appended to the serving tables, parents first.
WITH v AS (SELECT doc_uid, landed_at, trim(body, E' \t\n\r') AS b FROM landed_documents WHERE json_valid(trim(body, E' \t\n\r'))),
d AS (SELECT doc_uid, landed_at, b FROM v WHERE json_type(b) = 'OBJECT' AND json_type(b, '$.items') IN ('ARRAY', 'NULL')),
e AS (SELECT doc_uid, landed_at, unnest(json_extract(b, '$.items[*]')) AS item,
             generate_subscripts(json_extract(b, '$.items[*]'), 1) - 1 AS pos FROM d),
c AS (SELECT doc_uid, landed_at, pos, unnest(json_extract(item, '$.track.artists[*]')) AS a,
             generate_subscripts(json_extract(item, '$.track.artists[*]'), 1) - 1 AS artist_pos FROM e),
ba AS (
  SELECT json_extract_string(a, '$.id') AS artist_id, json_extract_string(a, '$.name') AS artist_name
  FROM c WHERE json_extract_string(a, '$.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(a, '$.id') ORDER BY landed_at DESC, doc_uid DESC, pos, artist_pos) = 1
), bl AS (
  SELECT json_extract_string(item, '$.track.album.id') AS album_id, json_extract_string(item, '$.track.album.name') AS album_name
  FROM e
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.track.album.id') ORDER BY landed_at DESC, doc_uid DESC, pos) = 1
), bs AS (
  SELECT json_extract_string(item, '$.track.id') AS song_id, json_extract_string(item, '$.track.name') AS song_name,
         json_extract_string(item, '$.track.album.id') AS album_id, json_extract_string(item, '$.track.artists[0].id') AS artist_id
  FROM e WHERE json_extract_string(item, '$.track.id') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(item, '$.track.id') ORDER BY landed_at DESC, doc_uid DESC, pos) = 1
),
da AS (SELECT artist_id, CASE WHEN artist_id IS NULL THEN 'null_key'
                WHEN artist_id IN (SELECT artist_id FROM known_artists) THEN 'already_loaded'
                WHEN artist_name IS NULL THEN 'null_name' END AS reason,
              artist_id IS NOT NULL AND artist_id IN (SELECT artist_id FROM known_artists) AS known FROM ba),
dl AS (SELECT album_id, CASE WHEN album_id IS NULL THEN 'null_key'
                WHEN album_id IN (SELECT album_id FROM known_albums) THEN 'already_loaded'
                WHEN album_name IS NULL THEN 'null_name' END AS reason,
              album_id IS NOT NULL AND album_id IN (SELECT album_id FROM known_albums) AS known FROM bl),
pa AS (SELECT artist_id FROM known_artists UNION SELECT artist_id FROM da WHERE reason IS NULL AND NOT known),
pl AS (SELECT album_id FROM known_albums UNION SELECT album_id FROM dl WHERE reason IS NULL AND NOT known),
ds AS (SELECT song_id,
              CASE WHEN song_id IS NULL THEN 'null_key'
                   WHEN song_id IN (SELECT song_id FROM known_songs) THEN 'already_loaded'
                   WHEN song_id IN (SELECT song_id FROM known_songs) THEN NULL
                   WHEN song_name IS NULL THEN 'null_name'
                   WHEN album_id IS NOT NULL AND album_id NOT IN (SELECT album_id FROM pl) THEN 'missing_album'
                   WHEN artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM pa) THEN 'missing_artist' END AS reason,
              song_id IS NOT NULL AND song_id IN (SELECT song_id FROM known_songs) AS known FROM bs),
out AS (
  SELECT 'artist' AS table_name, artist_id AS row_key, reason, known FROM da
  UNION ALL SELECT 'album', album_id, reason, known FROM dl
  UNION ALL SELECT 'song', song_id, reason, known FROM ds
)
SELECT table_name, row_key, CASE WHEN reason IS NULL THEN 'loaded' ELSE 'rejected' END AS outcome, reason FROM out
