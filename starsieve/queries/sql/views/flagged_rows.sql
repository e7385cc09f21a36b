-- uses: observations
SELECT *,
       coalesce(-9999 IN (u, g, z), false) AS failed,
       list_count([alpha, delta, u, g, r, i, z, redshift]) < 8 OR class IS NULL AS incomplete,
       CASE class WHEN 'GALAXY' THEN 0 WHEN 'STAR' THEN 1 WHEN 'QSO' THEN 2 END AS class_code
FROM observations
