-- uses: picture_files
SELECT DISTINCT path, asset_id, objid, gz2_class
FROM picture_files JOIN asset_map USING (asset_id) JOIN morphology ON objid = dr7objid
WHERE gz2_class <> ''
