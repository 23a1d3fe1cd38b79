-- A value's cell is the number of inner edges at or below it.
-- uses: valid_tracks
SELECT decade,
    len(list_filter(range(1, 20), lambda edge: edge / 20 <= danceability))::INTEGER AS dance_cell,
    len(list_filter(range(1, 20), lambda edge: edge / 20 <= energy))::INTEGER AS energy_cell,
    count(*) AS nb_tracks, count(*) FILTER (popularity > 70) AS nb_hits,
    avg(popularity) AS avg_popularity
FROM valid_tracks
WHERE danceability BETWEEN 0 AND 1 AND energy BETWEEN 0 AND 1
GROUP BY ALL
