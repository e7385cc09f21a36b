-- uses: catalog_records
SELECT line_id AS row_id, *,
       CASE class WHEN 'GALAXY' THEN 0 WHEN 'STAR' THEN 1 WHEN 'QSO' THEN 2 END AS class_code
FROM catalog_records WHERE status = 'ok' AND NOT coalesce(-9999 IN (u, g, z), false)
