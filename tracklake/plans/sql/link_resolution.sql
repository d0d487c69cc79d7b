-- Links grouped by the playlist id they yield, and whether that id was fetched.
WITH l AS (SELECT split_part(regexp_extract(link, '[^/]*$'), '?', 1) AS playlist_id, link, requested_at FROM playlist_links)
SELECT playlist_id, count(DISTINCT link) AS n_links, count(*) AS n_requests, min(requested_at) AS first_requested_at,
       playlist_id IN (SELECT playlist_id FROM playlist_pages) AS fetched
FROM l GROUP BY playlist_id
