-- uses: catalog_columns, value_frequencies
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM photometry) AS n_rows,
       coalesce(sum(n), 0)::BIGINT AS n_non_null, count(n) AS n_distinct
FROM catalog_columns LEFT JOIN value_frequencies USING (column_name)
GROUP BY column_name, ordinal, data_type
