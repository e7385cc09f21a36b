-- uses: raw_series AS series, fences
SELECT row_id, series AS column_name, value, if(value < fence_low, 'low', 'high') AS side
FROM series AS cells JOIN fences USING (series)
WHERE value NOT BETWEEN fence_low AND fence_high
