SELECT row_id, series || '_scaled' AS name, (value - mean) / scale AS scaled
FROM (SELECT * REPLACE (class_code::DOUBLE AS class_code) FROM unscaled)
UNPIVOT INCLUDE NULLS (value FOR series IN (alpha, delta, u, g, r, i, z, class_code))
JOIN scaler USING (series)
