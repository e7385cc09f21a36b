-- uses: valid_rows, clean_series
WITH RECURSIVE steps AS (
    SELECT class, series, 0 AS removals, list(value) AS kept
    FROM clean_series WHERE known_class AND series IN ('u', 'g', 'r', 'i', 'z', 'redshift')
    GROUP BY class, series
    UNION ALL
    SELECT class, series, removals + 1,
           [v FOR v IN kept IF v >= q1 - 1.5 * (q3 - q1) AND v <= q3 + 1.5 * (q3 - q1)] AS inliers
    FROM (SELECT *, list_aggregate(kept, 'quantile_cont', 0.25) AS q1,
                 list_aggregate(kept, 'quantile_cont', 0.75) AS q3
          FROM steps)
    WHERE len(inliers) < len(kept)
)
SELECT class, series AS column_name, max(len(kept)) AS n_before, max(removals) AS n_rounds,
       min(len(kept)) AS n_after, max(list_min(kept)) AS min_value,
       min(list_max(kept)) AS max_value, arg_max(list_avg(kept), removals) AS mean
FROM steps GROUP BY class, series
