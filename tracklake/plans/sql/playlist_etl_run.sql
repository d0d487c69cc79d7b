-- Serving keys after the end-to-end run: complete runs of requested playlists assembled,
-- normalized (the newest run wins), checked and loaded on top of the rows there before.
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
), latest_entries AS (
  SELECT ch.playlist_id, ch.run_id, ch."offset" + e.pos AS entry_no, e.item
  FROM chosen ch JOIN latest l USING (run_id)
  JOIN (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages) e USING (page_uid)
),
req AS (SELECT DISTINCT split_part(regexp_extract(link, '[^/]*$'), '?', 1) AS playlist_id FROM playlist_links),
runs_in AS (SELECT run_id FROM audit WHERE missing_pages = 0 AND playlist_id IN (SELECT playlist_id FROM req WHERE playlist_id <> '')),
e AS (
  SELECT ch.run_id AS doc_uid, NULL::TIMESTAMP AS landed_at, ch."offset" + x.pos AS pos, x.item
  FROM chosen ch JOIN runs_in USING (run_id)
  JOIN (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages) x USING (page_uid)
),
cr AS (SELECT doc_uid, landed_at, pos, unnest(range(len(item.track.artists))) AS artist_pos, unnest(item.track.artists) AS a FROM e),
ba AS (
  SELECT a.id AS artist_id, a.name AS artist_name FROM cr WHERE a.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY doc_uid DESC, pos, artist_pos) = 1
), bl AS (
  SELECT item.track.album.id AS album_id, item.track.album.name AS album_name FROM e
  QUALIFY row_number() OVER (PARTITION BY item.track.album.id ORDER BY doc_uid DESC, pos) = 1
), bs AS (
  SELECT item.track.id AS song_id, item.track.name AS song_name, item.track.album.id AS album_id, item.track.artists[1].id AS artist_id
  FROM e WHERE item.track.id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item.track.id ORDER BY doc_uid DESC, pos) = 1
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
SELECT 'artist' AS table_name, artist_id AS row_key, 'known' AS source FROM known_artists
UNION ALL SELECT 'album', album_id, 'known' FROM known_albums
UNION ALL SELECT 'song', song_id, 'known' FROM known_songs
UNION ALL SELECT table_name, row_key, 'batch' FROM out WHERE reason IS NULL
