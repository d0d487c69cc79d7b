-- Columns of the serving tables in declared order, with key and not-null flags.
SELECT * FROM (VALUES
  ('artist', 1, 'artist_id', 'string', true, true),
  ('artist', 2, 'artist_name', 'string', false, true),
  ('artist', 3, 'external_url', 'string', false, false),
  ('album', 1, 'album_id', 'string', true, true),
  ('album', 2, 'album_name', 'string', false, true),
  ('album', 3, 'release_date', 'date', false, false),
  ('album', 4, 'total_tracks', 'bigint', false, false),
  ('album', 5, 'url', 'string', false, false),
  ('song', 1, 'song_id', 'string', true, true),
  ('song', 2, 'song_name', 'string', false, true),
  ('song', 3, 'duration_ms', 'bigint', false, false),
  ('song', 4, 'url', 'string', false, false),
  ('song', 5, 'popularity', 'bigint', false, false),
  ('song', 6, 'song_added', 'date', false, false),
  ('song', 7, 'album_id', 'string', false, false),
  ('song', 8, 'artist_id', 'string', false, false)
) AS t(table_name, ordinal, column_name, data_type, is_key, not_null)
