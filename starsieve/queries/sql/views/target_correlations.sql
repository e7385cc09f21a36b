-- uses: valid_rows, clean_series, clean_columns
SELECT series, listed, count(value) AS n,
       CASE WHEN min(value) < max(value) AND min(target) < max(target)
            THEN if(series = 'redshift', 1, corr(value, target)) END AS corr
FROM clean_columns LEFT JOIN (FROM clean_series WHERE target IS NOT NULL) USING (series)
GROUP BY series, listed
