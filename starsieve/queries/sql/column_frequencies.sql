-- uses: value_frequencies
SELECT * FROM value_frequencies WHERE NOT (column_name IN ('u', 'g', 'z') AND double_value = -9999)
