-- uses: catalog_records
SELECT file_name, count(*) AS n_lines, count(*) FILTER (status = 'ok') AS n_records,
       count(*) FILTER (status = 'skipped') AS n_skipped,
       count(*) FILTER (status = 'bad_shape') AS n_bad_shape,
       count(*) FILTER (status = 'bad_value') AS n_bad_value,
       count(*) FILTER (-9999 IN (u, g, z)) AS n_sentinel
FROM catalog_records GROUP BY file_name
