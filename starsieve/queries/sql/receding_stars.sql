-- uses: observations
SELECT row_id, obj_id, alpha, delta, redshift
FROM observations WHERE class = 'STAR' AND redshift > 0
