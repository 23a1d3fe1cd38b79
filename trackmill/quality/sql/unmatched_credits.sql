-- uses: track_credits
SELECT artist_id, count(*) AS nb_tracks, count(*) FILTER (credit_position = 1) AS nb_lead_tracks,
    (SELECT min(changed_at) FROM artist_updates u WHERE u.id = artist_id) AS first_update_at
FROM track_credits
WHERE NOT EXISTS (SELECT 1 FROM artists a WHERE a.id = artist_id)
GROUP BY artist_id
