SELECT path, modified_at,
       try_cast(regexp_extract(path, '(?:^|/)(\d{1,18})\.(?i:jpg|jpeg|png)$', 1) AS BIGINT)
           AS asset_id
FROM image_files WHERE asset_id IS NOT NULL
