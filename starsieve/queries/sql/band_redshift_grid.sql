-- uses: grid_series AS series, bins
SELECT band, band_bin, redshift_bin, count(*) AS n
FROM (SELECT row_id, bins.series.band AS band,
             max(bin) FILTER (bins.series.axis = 'band') AS band_bin,
             max(bin) FILTER (bins.series.axis = 'redshift') AS redshift_bin
      FROM series AS cells JOIN bins
        ON cells.series = bins.series AND value >= bin_low AND (value < bin_high OR bin = 49)
      GROUP BY ALL)
GROUP BY ALL
