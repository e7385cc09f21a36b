-- uses: picture_files, classed_labels
SELECT asset_id, last(path ORDER BY modified_at, path) AS path, count(*) AS n_files,
       any_value(coarse_class) AS coarse_class
FROM picture_files
LEFT JOIN (SELECT asset_id, any_value(coarse_class) AS coarse_class
           FROM asset_map JOIN classed_labels ON objid = dr7objid
           GROUP BY asset_id HAVING count(DISTINCT coarse_class) = 1) USING (asset_id)
GROUP BY asset_id
