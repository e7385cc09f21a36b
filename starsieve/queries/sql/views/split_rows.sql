SELECT *,
       CASE WHEN row_number() OVER (ORDER BY md5('42:' || row_id)) <= (count(*) OVER () + 4) // 5
            THEN 'test' ELSE 'train' END AS split
FROM valid_rows
