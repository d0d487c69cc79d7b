-- Each served artist with its songs, albums, playing time, popularity, release span and most popular song.
SELECT a.artist_id, a.artist_name,
       (SELECT count(*) FROM known_songs s WHERE s.artist_id = a.artist_id) AS n_songs,
       (SELECT count(DISTINCT s.album_id) FROM known_songs s WHERE s.artist_id = a.artist_id) AS n_albums,
       (SELECT coalesce(sum(s.duration_ms), 0)::bigint FROM known_songs s WHERE s.artist_id = a.artist_id) AS total_ms,
       (SELECT avg(s.popularity) FROM known_songs s WHERE s.artist_id = a.artist_id) AS avg_popularity,
       (SELECT min(b.release_date) FROM known_songs s JOIN known_albums b USING (album_id) WHERE s.artist_id = a.artist_id) AS first_release,
       (SELECT max(b.release_date) FROM known_songs s JOIN known_albums b USING (album_id) WHERE s.artist_id = a.artist_id) AS last_release,
       t.song_id AS top_song_id
FROM known_artists a
LEFT JOIN (
  SELECT artist_id, song_id FROM known_songs
  QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY popularity DESC NULLS LAST, song_id) = 1
) t USING (artist_id)
