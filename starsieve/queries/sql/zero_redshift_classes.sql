SELECT class, count(*) AS n FROM photometry
WHERE abs(redshift) = 0 AND class IS NOT NULL GROUP BY class
