-- uses: column_counts, raw_series
SELECT column_name, ordinal, data_type, n_rows, n_rows - n_non_null AS n_null, n_non_null,
       n_distinct, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS q1, median(value) AS median, quantile_cont(value, 0.75) AS q3,
       max(value) AS max_value
FROM column_counts LEFT JOIN raw_series ON series = column_name
GROUP BY ALL
