-- uses: valid_rows
SELECT row_id, alpha, delta, u, g, r, i, z, class_code, redshift FROM valid_rows
