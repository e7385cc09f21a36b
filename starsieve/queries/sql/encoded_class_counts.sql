-- uses: valid_rows
SELECT class_code, count(*) AS n FROM valid_rows
WHERE class_code IS NOT NULL GROUP BY class_code ORDER BY class_code
