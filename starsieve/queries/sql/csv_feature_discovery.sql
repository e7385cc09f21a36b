WITH split AS (
    SELECT file_name, line_id, line_no,
        CASE WHEN line != '' AND regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') THEN [
            CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1)
        ] END AS fields
    FROM catalog_lines
), headers AS (
    SELECT DISTINCT ON (file_name) file_name, fields AS names
    FROM split WHERE line_no = 1 ORDER BY line_id
), cells AS (
    SELECT file_name, unnest(fields) AS field, generate_subscripts(fields, 1) AS ordinal
    FROM split JOIN headers USING (file_name)
    WHERE line_no > 1 AND len(fields) = len(names) AND fields != names
), judged AS (
    SELECT *, field IN ('', 'NA', 'NaN', '--') AS is_missing,
        CASE WHEN is_missing THEN NULL
            WHEN regexp_full_match(field, '[+-]?0*[0-9]{1,20}')
                THEN if(try_cast(field AS BIGINT) IS NULL, 2, 1)
            WHEN regexp_full_match(field, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                AND isfinite(try_cast(field AS DOUBLE)) THEN 3
            ELSE 4 END AS width
    FROM cells
), named AS (
    SELECT file_name, generate_subscripts(names, 1) AS ordinal, unnest(names) AS column_name
    FROM headers
)
SELECT file_name, ordinal::INT AS ordinal, column_name,
    count(field) AS n_records,
    count(*) FILTER (is_missing) AS n_missing,
    ['bigint', 'decimal(20,0)', 'double', 'string'][coalesce(max(width), 3)] AS data_type,
    CASE WHEN lower(column_name) = 'redshift' THEN 'target'
        WHEN lower(column_name) IN (
            'obj_id', 'run_id', 'rerun_id', 'cam_col', 'field_id', 'spec_obj_id', 'plate', 'mjd',
            'fiber_id'
        ) THEN 'dropped'
        WHEN lower(column_name) = 'class' OR data_type != 'string' THEN 'feature'
        ELSE 'left_out' END AS role
FROM named LEFT JOIN judged USING (file_name, ordinal)
GROUP BY file_name, named.ordinal, column_name
