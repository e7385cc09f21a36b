-- uses: picture_files
WITH links AS (FROM asset_map WHERE asset_id IS NOT NULL AND objid IS NOT NULL),
labelled AS (FROM morphology WHERE dr7objid IS NOT NULL AND gz2_class <> '')
SELECT if(count(objid) = 0, 'image_without_mapping', 'image_without_label') AS problem,
       asset_id AS id
FROM picture_files LEFT JOIN links USING (asset_id) LEFT JOIN labelled ON objid = dr7objid
GROUP BY asset_id HAVING count(dr7objid) = 0
UNION ALL
SELECT if(count(objid) = 0, 'label_without_mapping', 'label_without_image'), dr7objid
FROM labelled LEFT JOIN links ON objid = dr7objid LEFT JOIN picture_files USING (asset_id)
GROUP BY dr7objid HAVING count(path) = 0
