-- Distinct albums per release decade.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
a AS (SELECT item.track.album.id AS album_id, min(CASE WHEN regexp_full_match(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END) AS released
      FROM e WHERE item.track.album.id IS NOT NULL GROUP BY 1)
SELECT (year(released) // 10 * 10)::INTEGER AS decade, count(*) AS n_albums FROM a GROUP BY 1
