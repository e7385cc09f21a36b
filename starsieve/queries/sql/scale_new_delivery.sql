-- uses: valid_rows, scaler, valid_records AS unscaled, scaled_rows
SELECT row_id AS line_id, * EXCLUDE (row_id) FROM scaled_rows
