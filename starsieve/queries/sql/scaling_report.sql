-- uses: valid_rows, scaler
SELECT series AS feature, n, avg(value) AS mean_before, stddev_samp(value) AS std_before,
       round(avg((value - mean) / scale), 4) + 0 AS mean_after,
       round(stddev_samp((value - mean) / scale), 4) AS std_after
FROM scaler LEFT JOIN train_series USING (series) GROUP BY series, n
