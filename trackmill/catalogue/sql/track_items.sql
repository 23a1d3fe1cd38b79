-- Each valid track row with every item of its artist list, empty and repeated ones included.
-- uses: valid_tracks
SELECT unnest(items) AS artist_id, generate_subscripts(items, 1) AS place, * EXCLUDE (items)
FROM (SELECT *, string_split(translate(id_artists, '[]''', ''), ', ') AS items FROM valid_tracks)
