-- uses: valid_rows
SELECT class, class_code, count(*) AS n FROM valid_rows WHERE class IS NOT NULL GROUP BY ALL
