-- uses: valid_records AS valid_rows, scaler, valid_records AS unscaled, scaled_rows
SELECT row_id, split, alpha, delta, u, g, r, i, z, class_code, scaled_rows.* EXCLUDE (row_id),
       redshift
FROM split_rows JOIN scaled_rows USING (row_id)
