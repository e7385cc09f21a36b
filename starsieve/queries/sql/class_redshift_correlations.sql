-- uses: valid_rows, clean_series
SELECT class, series AS feature, count(value) AS n,
       CASE WHEN min(value) < max(value) AND min(target) < max(target)
            THEN corr(value, target) END AS corr
FROM (SELECT DISTINCT class, unnest(['alpha', 'delta', 'u', 'g', 'r', 'i', 'z']) AS series
      FROM valid_rows WHERE class_code IS NOT NULL)
LEFT JOIN (FROM clean_series WHERE target IS NOT NULL) USING (class, series)
GROUP BY class, series
