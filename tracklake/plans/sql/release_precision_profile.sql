-- How precisely albums state their release date.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
p AS (SELECT DISTINCT item.track.album.id AS album_id, item.track.album.release_date AS t FROM e WHERE item.track.album.id IS NOT NULL),
q AS (SELECT album_id, CASE WHEN t IS NULL THEN 'missing'
                            WHEN (CASE WHEN regexp_full_match(regexp_replace(t, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(t, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(t, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(t, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(t, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END) IS NULL THEN 'bad'
                            ELSE ['year', 'month', 'day'][1 + length(regexp_extract(regexp_replace(t, '^\s+|\s+$', '', 'g'), '^[^T ]*'))
                                                     - length(replace(regexp_extract(regexp_replace(t, '^\s+|\s+$', '', 'g'), '^[^T ]*'), '-', ''))] END AS precision
      FROM p)
SELECT precision, count(*) AS n_pairs, count(DISTINCT album_id) AS n_albums FROM q GROUP BY 1
