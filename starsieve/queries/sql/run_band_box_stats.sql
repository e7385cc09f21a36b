-- uses: run_band_series AS series, boxes
SELECT unnest(series), * EXCLUDE (series) FROM boxes
