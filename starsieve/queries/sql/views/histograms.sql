-- uses: bins
SELECT bins.*, count(value) AS n
FROM bins LEFT JOIN series AS cells
  ON cells.series = bins.series AND value >= bin_low AND (value < bin_high OR bin = 49)
GROUP BY ALL
