-- Earliest added date and fetch time of entries crediting each artist.
WITH e AS (SELECT page_uid, playlist_id, fetched_at, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
c AS (SELECT playlist_id, fetched_at, item, item.track.id AS song_id, item.track.artists[1].id AS lead_id,
             unnest(item.track.artists) AS a FROM e)
SELECT a.id AS artist_id, min(CASE WHEN regexp_full_match(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END) AS first_added, min(fetched_at) AS first_fetched_at
FROM c WHERE a.id IS NOT NULL GROUP BY a.id
