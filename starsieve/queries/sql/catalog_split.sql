-- uses: valid_rows, split_rows
SELECT row_id, split, alpha, delta, u, g, r, i, z, class_code, redshift FROM split_rows
