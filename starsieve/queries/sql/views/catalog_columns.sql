SELECT column_name, (row_number() OVER ())::INTEGER AS ordinal,
       replace(lower(column_type), 'varchar', 'string') AS data_type
FROM (DESCRIBE SELECT * EXCLUDE (row_id) FROM photometry)
