SELECT unnest(['alpha', 'delta', 'u', 'g', 'r', 'i', 'z', 'class_code', 'redshift']) AS series,
       unnest(range(9)) AS listed
