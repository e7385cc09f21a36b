SELECT * FROM galaxy_images
WHERE height > 0 AND width > 0 AND channels IN (1, 3)
  AND octet_length(pixels) = height::HUGEINT * width * channels
