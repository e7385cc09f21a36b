-- uses: observations
SELECT count(*) AS n_stars, count(receding) AS n_positive, count(*) FILTER (redshift = 0) AS n_zero,
       count(*) FILTER (redshift < 0) AS n_negative,
       100 * n_positive / nullif(n_stars, 0) AS pct_positive,
       min(receding) AS min_positive, max(receding) AS max_positive,
       avg(receding) AS mean_positive, median(receding) AS median_positive
FROM (SELECT *, if(redshift > 0, redshift, NULL) AS receding FROM observations WHERE class = 'STAR')
