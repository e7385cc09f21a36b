-- uses: readable_images
WITH objects AS (
    SELECT dr7objid AS objid, min(left(gz2_class, 1)) AS family,
        dr7objid IN (
            SELECT objid FROM asset_map JOIN readable_images USING (asset_id) WHERE objid NOTNULL
        ) AS has_picture
    FROM morphology
    WHERE dr7objid IS NOT NULL AND left(gz2_class, 1) IN ('E', 'S', 'A')
    GROUP BY dr7objid
    HAVING count(DISTINCT left(gz2_class, 1)) = 1
), members AS (
    SELECT DISTINCT objects.*, coalesce(asset_map.sample, 'unknown') AS sample
    FROM objects LEFT JOIN asset_map USING (objid)
)
SELECT sample,
    CASE family WHEN 'E' THEN 'smooth' WHEN 'S' THEN 'features_or_disk' ELSE 'star_or_artifact' END
        AS coarse_class,
    count(*) AS n_objects,
    count(*) FILTER (NOT has_picture) AS n_missing,
    n_objects / sum(n_objects) OVER (PARTITION BY sample) AS share_before,
    (n_objects - n_missing) / nullif(sum(n_objects - n_missing) OVER (PARTITION BY sample), 0)
        AS share_after
FROM members
GROUP BY sample, family
