-- uses: class_redshift_series
WITH points AS (
    SELECT series, unnest(range(100))::INTEGER AS point, min(value) AS lo, max(value) AS hi,
           count(*) AS n, avg(value) AS mean, median(value) AS median,
           if(lo < hi, stddev_samp(value) * pow(n, -0.2), NULL) AS h
    FROM class_redshift_series GROUP BY series
), curves AS (
    SELECT series, point, lo + point * (hi - lo) / 99 AS redshift, n, mean, median,
           avg(exp(-pow((lo + point * (hi - lo) / 99 - value) / h, 2) / 2) / h / sqrt(2 * pi()))
               AS density
    FROM points JOIN class_redshift_series USING (series) GROUP BY ALL
)
SELECT series AS class_name, point, redshift, if(density < 1e-12, 0, density) AS density,
       n, mean, median
FROM curves
