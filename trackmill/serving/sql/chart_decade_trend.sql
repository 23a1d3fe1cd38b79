-- uses: mart_audio_by_decade
SELECT decade, unnest(['avg_popularity', 'avg_danceability', 'avg_energy']) AS variable,
    unnest([avg_popularity / 100, avg_danceability, avg_energy]) AS value
FROM (SELECT * FROM mart_audio_by_decade ORDER BY decade LIMIT 100)
