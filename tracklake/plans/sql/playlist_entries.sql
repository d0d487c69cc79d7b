-- One row per entry of every page row, with its place in the playlist.
WITH e AS (SELECT page_uid, run_id, playlist_id, page_no, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT page_uid, pos, run_id, playlist_id, page_no * 100 + pos AS entry_no, item.track.id AS song_id,
       item.track.album.id AS album_id, item.added_at AS added_at, item.track IS NULL AS is_null_track
FROM e
