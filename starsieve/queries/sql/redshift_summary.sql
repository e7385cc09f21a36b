-- uses: observations
SELECT count(*) AS n_rows, min(redshift) AS min_value, max(redshift) AS max_value,
       avg(redshift) AS mean, median(redshift) AS median,
       (SELECT redshift FROM observations WHERE redshift IS NOT NULL
        GROUP BY redshift ORDER BY count(*) DESC, redshift LIMIT 1) AS mode_value,
       stddev_samp(redshift) AS std, count(DISTINCT redshift) AS n_distinct,
       count(*) FILTER (redshift = 0) AS n_zero, count(*) FILTER (redshift < 0) AS n_negative,
       count(*) FILTER (redshift > 0) AS n_positive,
       100 * n_zero / nullif(n_rows, 0) AS pct_zero,
       100 * n_negative / nullif(n_rows, 0) AS pct_negative,
       100 * n_positive / nullif(n_rows, 0) AS pct_positive
FROM observations
