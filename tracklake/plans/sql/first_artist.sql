-- Each entry's track id and first credited artist id.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT page_uid, pos, item.track.id AS song_id, item.track.artists[1].id AS artist_id FROM e
