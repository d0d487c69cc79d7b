-- Distinct raw added-at texts and the calendar dates written in them.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages),
t AS (SELECT DISTINCT item.added_at AS added_text FROM e WHERE item.added_at IS NOT NULL)
SELECT added_text, CASE WHEN regexp_full_match(regexp_replace(added_text, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(added_text, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(added_text, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(added_text, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(added_text, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END AS added_date FROM t
