-- uses: catalog_csv AS csv, checked_lines
SELECT line_id, file_name, status, f[1]::BIGINT AS obj_id, f[2]::DOUBLE AS alpha,
       f[3]::DOUBLE AS delta, f[4]::DOUBLE AS u, f[5]::DOUBLE AS g, f[6]::DOUBLE AS r,
       f[7]::DOUBLE AS i, f[8]::DOUBLE AS z, f[9]::BIGINT AS run_id, f[10]::BIGINT AS rerun_id,
       f[11]::BIGINT AS cam_col, f[12]::BIGINT AS field_id, f[13]::DECIMAL(20, 0) AS spec_obj_id,
       f[14] AS class, f[15]::DOUBLE AS redshift, f[16]::BIGINT AS plate, f[17]::BIGINT AS mjd,
       f[18]::BIGINT AS fiber_id
FROM checked_lines
