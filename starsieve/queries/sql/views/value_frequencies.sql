-- uses: observations
SELECT column_name, value AS integer_value, NULL::DOUBLE AS double_value,
       NULL::VARCHAR AS text_value, count(*) AS n
FROM (SELECT COLUMNS('_id$|cam_col|plate|mjd')::DECIMAL(20, 0) FROM observations)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
GROUP BY ALL
UNION ALL
SELECT column_name, NULL, value, NULL, count(*)
FROM observations UNPIVOT (value FOR column_name IN (alpha, delta, u, g, r, i, z, redshift))
GROUP BY column_name, value
UNION ALL
SELECT 'class', NULL, NULL, class, count(*) FROM observations WHERE class IS NOT NULL GROUP BY class
