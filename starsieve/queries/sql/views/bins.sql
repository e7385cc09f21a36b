SELECT series, bin::INTEGER AS bin, lo + bin * ((hi - lo) / 50) AS bin_low,
       if(bin = 49, hi, lo + (bin + 1) * ((hi - lo) / 50)) AS bin_high
FROM (SELECT series, min(value) - if(min(value) = max(value), 0.5, 0) AS lo,
             max(value) + if(min(value) = max(value), 0.5, 0) AS hi, unnest(range(50)) AS bin
      FROM series AS cells GROUP BY series)
