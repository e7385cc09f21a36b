SELECT spec_obj_id, count(*) AS n_rows, count(DISTINCT class) AS n_classes,
       list(DISTINCT class ORDER BY class) AS classes
FROM photometry WHERE spec_obj_id IS NOT NULL AND class IS NOT NULL
GROUP BY spec_obj_id HAVING n_classes > 1
