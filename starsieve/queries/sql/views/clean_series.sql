SELECT row_id, run_id, class, known_class, target, series, value
FROM (SELECT * REPLACE (class_code::DOUBLE AS class_code), redshift AS target,
             class_code IS NOT NULL AS known_class
      FROM valid_rows)
UNPIVOT (value FOR series IN (alpha, delta, u, g, r, i, z, class_code, redshift))
