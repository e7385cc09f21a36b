-- uses: target_correlations
SELECT series AS column_name, n, corr,
       (row_number() OVER (ORDER BY corr DESC NULLS LAST, series))::INTEGER AS place
FROM target_correlations
