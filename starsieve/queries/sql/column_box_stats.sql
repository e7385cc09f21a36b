-- uses: raw_series AS series, boxes, catalog_columns
SELECT column_name, coalesce(n, 0) AS n, q1, median, q3, whisker_low, whisker_high,
       coalesce(n_outliers, 0) AS n_outliers
FROM catalog_columns LEFT JOIN boxes ON series = column_name
WHERE data_type <> 'string'
