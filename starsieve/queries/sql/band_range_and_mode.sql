-- uses: value_frequencies
SELECT band, min(double_value) AS min_value, max(double_value) AS max_value,
       first(double_value ORDER BY n DESC, double_value) AS mode_value,
       coalesce(max(n), 0) AS mode_count
FROM (SELECT unnest(['u', 'g', 'z']) AS band) LEFT JOIN value_frequencies ON column_name = band
GROUP BY band
