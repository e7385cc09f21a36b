-- uses: catalog_columns, raw_series
SELECT *,
       CASE WHEN abs(skewness) < 0.5 THEN 'symmetric' WHEN abs(skewness) <= 1 THEN 'moderate'
            WHEN abs(skewness) > 1 THEN 'high' END AS verdict,
       (row_number() OVER (ORDER BY skewness DESC NULLS LAST, column_name))::INTEGER AS place
FROM (SELECT column_name, count(value) AS n,
             CASE WHEN n < 3 THEN NULL WHEN min(value) = max(value) THEN 0
                  ELSE round_even(1000 * avg(pow(deviation, 3)) / pow(avg(pow(deviation, 2)), 1.5)
                                  * sqrt(n * (n - 1)) / (n - 2), 0) / 1000 END AS skewness
      FROM catalog_columns
      LEFT JOIN (SELECT *, value - avg(value) OVER (PARTITION BY series) AS deviation
                 FROM raw_series) ON series = column_name
      WHERE data_type <> 'string'
      GROUP BY column_name)
