-- uses: flagged_rows
SELECT count(*) AS rows_before, count(*) FILTER (failed) AS rows_removed,
       count(*) FILTER (NOT failed) AS rows_after,
       18 AS columns_before, 9 AS columns_removed, 9 AS columns_after,
       count(*) FILTER (NOT failed AND class_code IS NULL) AS rows_without_code
FROM flagged_rows
