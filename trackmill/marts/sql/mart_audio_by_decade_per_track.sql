-- uses: mart_audio_by_decade with silver_rows = unique_tracks
SELECT * FROM mart_audio_by_decade
