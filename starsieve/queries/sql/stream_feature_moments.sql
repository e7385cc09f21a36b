-- uses: valid_rows, clean_series
SELECT class, series AS column_name, count(*) AS n, avg(value) AS mean, stddev_pop(value) AS std,
       min(value) AS min_value, max(value) AS max_value
FROM clean_series WHERE known_class AND series <> 'class_code' GROUP BY class, series
