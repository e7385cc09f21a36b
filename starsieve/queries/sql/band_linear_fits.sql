-- uses: valid_rows, clean_series, split_rows
WITH points AS (
    SELECT series AS band, split, value, target
    FROM clean_series JOIN split_rows USING (row_id) WHERE target IS NOT NULL
), fits AS (
    SELECT band, count(value) AS n_train, min(value) < max(value) AS varies,
           if(varies, regr_slope(target, value), NULL) AS slope,
           if(varies, regr_intercept(target, value), NULL) AS intercept,
           if(varies AND min(target) < max(target), regr_r2(target, value), NULL) AS r2_train
    FROM (SELECT unnest(['u', 'g', 'r', 'i', 'z']) AS band)
    LEFT JOIN (FROM points WHERE split = 'train') USING (band)
    GROUP BY band
)
SELECT band, n_train, count(value) AS n_test, slope, intercept, r2_train,
       sqrt(avg(pow(intercept + slope * value - target, 2))) AS rmse_test
FROM fits LEFT JOIN (FROM points WHERE split = 'test') USING (band)
GROUP BY ALL
