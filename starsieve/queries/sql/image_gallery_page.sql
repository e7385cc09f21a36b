-- uses: readable_images
SELECT row_number() OVER (ORDER BY asset_id) - 1 AS ordinal, *
FROM readable_images QUALIFY ordinal BETWEEN 14 AND 21
