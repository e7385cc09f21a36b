-- uses: valid_rows, clean_series, clean_columns
SELECT column_x, column_y, count(x) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS corr
FROM (SELECT series AS column_x, unnest((SELECT list(series) FROM clean_columns)) AS column_y
      FROM clean_columns)
LEFT JOIN (SELECT a.series AS column_x, b.series AS column_y, a.value AS x, b.value AS y
           FROM clean_series AS a JOIN clean_series AS b USING (row_id)) USING (column_x, column_y)
GROUP BY column_x, column_y
