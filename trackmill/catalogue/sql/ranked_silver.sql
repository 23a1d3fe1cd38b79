-- uses: silver_rows
SELECT *, (rank() OVER (PARTITION BY decade ORDER BY popularity DESC))::INTEGER AS rank_in_decade
FROM silver_rows
