-- uses: observations
SELECT row_id, series, value
FROM (SELECT row_id, COLUMNS(* EXCLUDE (row_id, class))::VARCHAR::DOUBLE FROM observations)
UNPIVOT (value FOR series IN (COLUMNS(* EXCLUDE (row_id))))
