SELECT * FROM (
    SELECT 'asset_with_many_objects' AS problem, asset_id AS id, count(DISTINCT objid) AS n_partners
    FROM asset_map GROUP BY asset_id
    UNION ALL
    SELECT 'object_with_many_assets', objid, count(DISTINCT asset_id) FROM asset_map GROUP BY objid
    UNION ALL
    SELECT 'object_with_many_labels', dr7objid, count(DISTINCT nullif(gz2_class, ''))
    FROM morphology GROUP BY dr7objid)
WHERE id IS NOT NULL AND n_partners > 1
