-- uses: valid_rows, split_rows
SELECT row_id, obj_id,
       if(obj_id IS NULL, 0, count(*) FILTER (split = 'train') OVER (PARTITION BY obj_id))
           AS n_same_object,
       count(*) FILTER (split = 'train') OVER (PARTITION BY alpha, delta, u, g, r, i, z, class_code)
           AS n_same_features,
       n_same_object + n_same_features > 0 AS leaked
FROM split_rows
QUALIFY split = 'test'
