-- uses: valid_rows
SELECT class AS series, redshift AS value
FROM valid_rows WHERE class_code IS NOT NULL AND redshift IS NOT NULL
