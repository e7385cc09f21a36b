SELECT unnest(['dr7objid', 'ra_deg', 'dec_deg', 'gz2_class', 'total_votes']) AS column_name,
       unnest([1, 2, 3, 4, 5]) AS ordinal,
       unnest(['bigint', 'double', 'double', 'string', 'bigint']) AS data_type,
       count(*) AS n_rows,
       unnest([count(dr7objid), count(*) FILTER (NOT isnan(ra_deg)),
               count(*) FILTER (NOT isnan(dec_deg)), count(gz2_class), count(total_votes)])
           AS n_non_null
FROM morphology
