-- uses: clean_series, split_rows
SELECT * FROM clean_series WHERE row_id IN (SELECT row_id FROM split_rows WHERE split = 'train')
