SELECT line_id, file_name,
       CASE WHEN line_no <= 1 OR line = '' THEN 'skipped'
            WHEN NOT well_formed OR len(fields) <> len(types) THEN 'bad_shape'
            WHEN list_bool_and([
                fields[k] IS NULL OR CASE types[k]
                    WHEN 'text' THEN true
                    WHEN 'double' THEN
                        regexp_full_match(fields[k], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                        AND coalesce(isfinite(try_cast(fields[k] AS DOUBLE)), false)
                    WHEN 'bigint' THEN regexp_full_match(fields[k], '[+-]?\d+')
                        AND try_cast(fields[k] AS BIGINT) IS NOT NULL
                    ELSE regexp_full_match(fields[k], '[+-]?0*\d{1,20}') END
                FOR k IN range(1, len(types) + 1)]) THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE WHEN status = 'ok' THEN fields END AS f
FROM (SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^,"]*),)+') AS well_formed,
             [if(field IN ('', 'NA', 'NaN'), NULL, field)
              FOR field IN [if(raw LIKE '"%', replace(raw[2:-2], '""', '"'), raw)
                            FOR raw IN regexp_extract_all(line || ',', '("([^"]|"")*"|[^,"]*),', 1)]
             ] AS fields
      FROM csv)
