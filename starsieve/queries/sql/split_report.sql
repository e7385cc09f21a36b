-- uses: valid_rows, split_rows
SELECT split, count(row_id) AS n_rows, 8 AS n_features,
       100 * n_rows / nullif((SELECT count(*) FROM valid_rows), 0) AS pct
FROM (SELECT unnest(['train', 'test']) AS split) LEFT JOIN split_rows USING (split)
GROUP BY split
