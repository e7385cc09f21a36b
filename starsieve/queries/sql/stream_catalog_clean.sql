-- uses: valid_records
SELECT line_id, alpha, delta, u, g, r, i, z, class_code, redshift FROM valid_records
