-- Violations of the serving tables' key, not-null and reference rules, per table and rule.
SELECT 'artist' AS table_name, 'null_key' AS rule, count(*) FILTER (WHERE artist_id IS NULL) AS n FROM known_artists
UNION ALL SELECT 'artist', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM known_artists WHERE artist_id IS NOT NULL GROUP BY artist_id HAVING count(*) > 1)
UNION ALL SELECT 'artist', 'null_name', count(*) FILTER (WHERE artist_name IS NULL) FROM known_artists
UNION ALL SELECT 'album', 'null_key', count(*) FILTER (WHERE album_id IS NULL) FROM known_albums
UNION ALL SELECT 'album', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM known_albums WHERE album_id IS NOT NULL GROUP BY album_id HAVING count(*) > 1)
UNION ALL SELECT 'album', 'null_name', count(*) FILTER (WHERE album_name IS NULL) FROM known_albums
UNION ALL SELECT 'song', 'null_key', count(*) FILTER (WHERE song_id IS NULL) FROM known_songs
UNION ALL SELECT 'song', 'duplicate_key', coalesce(sum(c), 0) FROM (SELECT count(*) AS c FROM known_songs WHERE song_id IS NOT NULL GROUP BY song_id HAVING count(*) > 1)
UNION ALL SELECT 'song', 'null_name', count(*) FILTER (WHERE song_name IS NULL) FROM known_songs
UNION ALL SELECT 'song', 'missing_album', count(*) FROM known_songs s
  WHERE s.album_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_albums a WHERE a.album_id = s.album_id)
UNION ALL SELECT 'song', 'missing_artist', count(*) FROM known_songs s
  WHERE s.artist_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM known_artists a WHERE a.artist_id = s.artist_id)
