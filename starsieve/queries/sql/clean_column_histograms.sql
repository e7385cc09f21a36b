-- uses: valid_rows, clean_series AS series, histograms
SELECT series AS column_name, bin, bin_low, bin_high, n FROM histograms
