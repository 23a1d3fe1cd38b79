-- uses: unique_tracks, upsert_tracks
SELECT a.id, CASE WHEN b.id IS NULL THEN 'added' ELSE 'changed' END AS change_type,
    CASE WHEN b.id IS NOT NULL THEN concat_ws(',',
        CASE WHEN b.name IS DISTINCT FROM a.name THEN 'name' END,
        CASE WHEN b.popularity IS DISTINCT FROM a.popularity THEN 'popularity' END,
        CASE WHEN b.duration_ms IS DISTINCT FROM a.duration_ms THEN 'duration_ms' END,
        CASE WHEN b.explicit IS DISTINCT FROM a.explicit THEN 'explicit' END,
        CASE WHEN b.id_artists IS DISTINCT FROM a.id_artists THEN 'id_artists' END,
        CASE WHEN b.release_date IS DISTINCT FROM a.release_date THEN 'release_date' END,
        CASE WHEN b.danceability IS DISTINCT FROM a.danceability THEN 'danceability' END,
        CASE WHEN b.energy IS DISTINCT FROM a.energy THEN 'energy' END,
        CASE WHEN b.loudness IS DISTINCT FROM a.loudness THEN 'loudness' END,
        CASE WHEN b.acousticness IS DISTINCT FROM a.acousticness THEN 'acousticness' END,
        CASE WHEN b.valence IS DISTINCT FROM a.valence THEN 'valence' END,
        CASE WHEN b.tempo IS DISTINCT FROM a.tempo THEN 'tempo' END)
    END AS changed_columns,
    b.popularity AS old_popularity, a.popularity AS new_popularity
FROM upsert_tracks a
LEFT JOIN unique_tracks b ON a.id = b.id
WHERE changed_columns IS DISTINCT FROM ''
