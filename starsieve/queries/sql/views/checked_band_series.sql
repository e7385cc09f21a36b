-- uses: raw_series
SELECT * FROM raw_series WHERE series IN ('u', 'g', 'z')
