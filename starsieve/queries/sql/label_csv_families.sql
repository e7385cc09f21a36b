-- uses: label_records
SELECT left(gz2_class, 1) AS family, count(DISTINCT gz2_class) AS n_labels,
       list(DISTINCT gz2_class ORDER BY gz2_class) AS labels
FROM label_records WHERE gz2_class IS NOT NULL GROUP BY family
