-- uses: train_series, clean_columns
SELECT series, count(value) AS n,
       if(min(value) = max(value), min(value), avg(value)) AS mean,
       if(min(value) = max(value), 1, stddev_pop(value)) AS scale
FROM clean_columns LEFT JOIN train_series USING (series)
WHERE series <> 'redshift'
GROUP BY series
