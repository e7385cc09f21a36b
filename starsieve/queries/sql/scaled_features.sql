-- uses: valid_rows, scaler, valid_rows AS unscaled, scaled_rows
SELECT row_id, split, scaled_rows.* EXCLUDE (row_id), redshift
FROM split_rows JOIN scaled_rows USING (row_id)
