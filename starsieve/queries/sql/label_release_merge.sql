-- uses: label_records
SELECT * EXCLUDE (line_id),
       if(dr7objid IN (SELECT dr7objid FROM morphology), 'updated', 'inserted') AS outcome
FROM label_records WHERE dr7objid IS NOT NULL
QUALIFY line_id = max(line_id) OVER (PARTITION BY dr7objid)
UNION ALL
SELECT *, 'kept' FROM morphology ANTI JOIN label_records USING (dr7objid)
