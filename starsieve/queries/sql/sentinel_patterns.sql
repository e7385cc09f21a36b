SELECT if(u = -9999, 'u', '') || if(g = -9999, 'g', '') || if(r = -9999, 'r', '')
           || if(i = -9999, 'i', '') || if(z = -9999, 'z', '') AS failed_bands,
       count(*) AS n_rows, min(row_id) AS first_row_id,
       regexp_matches(failed_bands, '[ugz]') AS removed_by_cleaning
FROM photometry WHERE failed_bands <> '' GROUP BY failed_bands
