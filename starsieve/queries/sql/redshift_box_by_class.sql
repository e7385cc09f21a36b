-- uses: class_redshift_series AS series, boxes
SELECT series AS class_name, list_position(['GALAXY', 'STAR', 'QSO'], series) - 1 AS class_code,
       * EXCLUDE (series)
FROM boxes
