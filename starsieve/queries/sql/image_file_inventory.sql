SELECT array_to_string(parts[:-2], '/') AS folder,
       if(contains(parts[-1], '.'), string_split(parts[-1], '.')[-1], '') AS extension,
       count(*) AS n_files, sum(size)::BIGINT AS n_bytes, count(*) FILTER (size = 0) AS n_empty
FROM (SELECT string_split(path, '/') AS parts, octet_length(content) AS size FROM image_files)
GROUP BY ALL
