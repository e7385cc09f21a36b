-- uses: fences
SELECT series, n, q1, median, q3,
       least(q1, min(value) FILTER (value >= fence_low)) AS whisker_low,
       greatest(q3, max(value) FILTER (value <= fence_high)) AS whisker_high,
       count(*) FILTER (value NOT BETWEEN fence_low AND fence_high) AS n_outliers
FROM series AS cells JOIN fences USING (series)
GROUP BY series, n, q1, median, q3
