-- uses: valid_rows, clean_series
SELECT row_id, {'band': series, 'axis': unnest(['band', 'redshift'])} AS series,
       unnest([value, target]) AS value
FROM clean_series WHERE clean_series.series IN ('u', 'g', 'r', 'i', 'z') AND target IS NOT NULL
