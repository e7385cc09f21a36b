-- uses: classed_labels
SELECT coalesce(coarse_class, 'unknown') AS coarse_class, count(*) AS n_rows,
       count(DISTINCT dr7objid) AS n_objects, count(*) / sum(count(*)) OVER () AS share
FROM classed_labels GROUP BY classed_labels.coarse_class
