SELECT series, len(sorted) AS n,
       [sorted[1 + k * (n - 1) // 4] + k * (n - 1) % 4 / 4
            * (sorted[1 + (k * (n - 1) + 3) // 4] - sorted[1 + k * (n - 1) // 4])
        FOR k IN [1, 2, 3]] AS quartiles,
       quartiles[1] AS q1, quartiles[2] AS median, quartiles[3] AS q3,
       q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
FROM (SELECT series, list(value ORDER BY value) AS sorted FROM series GROUP BY ALL)
