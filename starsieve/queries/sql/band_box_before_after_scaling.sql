-- uses: valid_rows, scaler, train_series AS series, boxes
SELECT series AS band, stage, stages.n, (q1 - shift) / unit AS q1,
       (median - shift) / unit AS median, (q3 - shift) / unit AS q3,
       (whisker_low - shift) / unit AS whisker_low, (whisker_high - shift) / unit AS whisker_high,
       coalesce(n_outliers, 0) AS n_outliers
FROM (SELECT series, n, unnest(['raw', 'scaled']) AS stage, unnest([0, mean]) AS shift,
             unnest([1, scale]) AS unit
      FROM scaler WHERE series IN ('u', 'g', 'r', 'i', 'z')) AS stages
LEFT JOIN boxes USING (series)
