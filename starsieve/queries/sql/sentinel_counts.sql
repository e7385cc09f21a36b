-- uses: raw_series
SELECT band, count(value) AS n_sentinel
FROM (SELECT unnest(['u', 'g', 'z']) AS band)
LEFT JOIN raw_series ON series = band AND value = -9999
GROUP BY band
