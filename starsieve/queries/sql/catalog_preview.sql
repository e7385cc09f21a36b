-- uses: observations
SELECT * FROM observations ORDER BY row_id LIMIT 5
