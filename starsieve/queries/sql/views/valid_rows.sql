-- uses: flagged_rows
SELECT * FROM flagged_rows WHERE NOT failed
