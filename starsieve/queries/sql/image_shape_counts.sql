-- uses: readable_images
SELECT height, width, channels, count(*) AS n_images, count(*) / sum(count(*)) OVER () AS share
FROM readable_images GROUP BY height, width, channels
