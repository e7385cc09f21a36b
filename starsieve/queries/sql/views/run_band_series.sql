-- uses: valid_rows, clean_series
SELECT {'run_id': run_id, 'band': series} AS series, value
FROM clean_series WHERE clean_series.series IN ('u', 'g', 'r', 'i', 'z')
