-- Counts of named data-quality problems in the fetched pages.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages), x AS (
  SELECT count(*) FILTER (WHERE item.track IS NULL) AS null_track,
         count(*) FILTER (WHERE item.is_local) AS local_file,
         count(*) FILTER (WHERE item.track IS NOT NULL AND item.track.id IS NULL) AS null_song_id,
         count(*) FILTER (WHERE item.track IS NOT NULL AND item.track.album.id IS NULL) AS null_album_id,
         count(*) FILTER (WHERE item.track IS NOT NULL AND item.track.artists IS NULL) AS null_artists,
         count(*) FILTER (WHERE item.track IS NOT NULL AND len(item.track.artists) = 0) AS empty_artists,
         count(*) FILTER (WHERE len(item.track.artists) > 0 AND item.track.artists[1].id IS NULL) AS null_first_artist_id,
         count(*) FILTER (WHERE item.track.album.release_date IS NOT NULL AND (CASE WHEN regexp_full_match(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.track.album.release_date, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END) IS NULL) AS bad_release_date,
         count(*) FILTER (WHERE (CASE WHEN regexp_full_match(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '(\d{4})(?:-(\d{1,2})(?:-(\d{1,2}))?)?(?:[T ].*)?') AND left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) <> '0000'
       THEN try_cast(left(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), 4) || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-(\d{1,2})', 1), ''), '1'), 2, '0') || '-' ||
            lpad(coalesce(nullif(regexp_extract(regexp_replace(item.added_at, '^\s+|\s+$', '', 'g'), '^\d{4}-\d{1,2}-(\d{1,2})', 1), ''), '1'), 2, '0') AS DATE) END) IS NULL) AS bad_added_at
  FROM e
), y AS (
  SELECT count(*) FILTER (WHERE items IS NULL) AS unreadable_page,
         count(*) - count(DISTINCT (run_id, page_no)) AS retried_page
  FROM playlist_pages
)
UNPIVOT (SELECT * FROM x, y) ON COLUMNS(*) INTO NAME rule VALUE n
