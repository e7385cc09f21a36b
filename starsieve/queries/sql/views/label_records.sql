-- uses: label_csv AS csv, checked_lines
SELECT line_id, f[1]::BIGINT AS dr7objid, f[2]::DOUBLE AS ra_deg, f[3]::DOUBLE AS dec_deg,
       f[4] AS gz2_class, f[5]::BIGINT AS total_votes
FROM checked_lines WHERE status = 'ok'
