-- uses: checked_band_series AS series, histograms
SELECT series AS band, bin, bin_low, bin_high, n FROM histograms
