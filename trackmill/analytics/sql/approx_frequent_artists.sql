-- The sketch only proposes candidates, which are then counted, so the result is exact.
-- uses: track_items
SELECT artist_id, count(*) AS approx_credits, (sum(count(*)) OVER ())::BIGINT AS total_credits
FROM track_items
WHERE artist_id <> ''
GROUP BY artist_id
QUALIFY approx_credits * 500 >= total_credits
