-- Entries whose song, album or credited artist name is NULL.
WITH e AS (SELECT page_uid, unnest(range(len(items))) AS pos, unnest(items) AS item FROM playlist_pages)
SELECT 'song' AS entity, page_uid, pos, NULL::INTEGER AS artist_pos FROM e WHERE item.track.name IS NULL
UNION ALL
SELECT 'album', page_uid, pos, NULL FROM e WHERE item.track.album.name IS NULL
UNION ALL
SELECT 'artist', page_uid, pos, artist_pos FROM (
  SELECT page_uid, pos, unnest(range(len(item.track.artists))) AS artist_pos, unnest(item.track.artists) AS a FROM e
) WHERE a.name IS NULL
