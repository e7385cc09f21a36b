-- uses: flagged_rows
SELECT run_id, count(*) AS n_rows, count(DISTINCT obj_id) AS n_objects,
       count(*) FILTER (failed) AS n_sentinel_rows,
       count(*) FILTER (incomplete) AS n_incomplete_rows,
       median(redshift) FILTER (NOT failed) AS median_redshift,
       stddev_samp(redshift) FILTER (NOT failed) AS std_redshift
FROM flagged_rows GROUP BY run_id
