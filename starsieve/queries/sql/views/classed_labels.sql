SELECT *, CASE left(gz2_class, 1) WHEN 'E' THEN 'smooth' WHEN 'S' THEN 'features_or_disk'
                                  WHEN 'A' THEN 'star_or_artifact' END AS coarse_class
FROM morphology
