-- Playlist id of each distinct link: text after the last '/', cut before the first '?'.
SELECT link, split_part(regexp_extract(link, '[^/]*$'), '?', 1) AS playlist_id, count(*) AS n_requests
FROM playlist_links GROUP BY link
