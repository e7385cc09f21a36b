-- uses: catalog_records
SELECT * EXCLUDE (file_name) FROM catalog_records WHERE status <> 'skipped'
