-- uses: flagged_rows
SELECT mjd, count(*) AS n_rows, count(*) FILTER (failed) AS n_sentinel_rows,
       count(*) FILTER (incomplete) AS n_incomplete_rows,
       count(*) FILTER (redshift = 0) AS n_zero_redshift
FROM flagged_rows WHERE mjd IS NOT NULL GROUP BY mjd
