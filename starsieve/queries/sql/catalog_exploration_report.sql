-- uses: column_counts, target_correlations
SELECT count(*) AS n_rows,
       (SELECT sum(n_rows - n_non_null)::BIGINT FROM column_counts) AS n_null_cells,
       (SELECT count(*)::INTEGER FROM column_counts WHERE n_distinct = 1) AS n_constant_columns,
       count(*) FILTER (redshift = 0) AS n_zero_redshift,
       100 * count(*) FILTER (class = 'STAR' AND redshift > 0)
           / nullif(count(*) FILTER (class = 'STAR'), 0) AS pct_stars_positive,
       count(*) FILTER (failed) AS n_sentinel_rows, count(*) FILTER (NOT failed) AS n_clean_rows,
       (SELECT first(series ORDER BY corr DESC, listed) FROM target_correlations
        WHERE corr IS NOT NULL AND series <> 'redshift') AS best_feature,
       (SELECT max(corr) FROM target_correlations WHERE series <> 'redshift') AS best_corr
FROM flagged_rows
