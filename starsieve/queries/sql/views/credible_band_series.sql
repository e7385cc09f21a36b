-- uses: checked_band_series
SELECT * FROM checked_band_series WHERE value > -100
