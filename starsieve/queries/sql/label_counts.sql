SELECT gz2_class, count(*) AS n_rows, count(DISTINCT dr7objid) AS n_objects
FROM morphology WHERE gz2_class <> '' GROUP BY gz2_class
