-- uses: column_counts
SELECT column_name, ordinal, data_type, n_rows, n_rows - n_non_null AS n_null, n_non_null
FROM column_counts
