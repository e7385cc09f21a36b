SELECT * REPLACE (
    if(isnan(alpha), NULL, alpha) AS alpha, if(isnan(delta), NULL, delta) AS delta,
    if(isnan(u), NULL, u) AS u, if(isnan(g), NULL, g) AS g, if(isnan(r), NULL, r) AS r,
    if(isnan(i), NULL, i) AS i, if(isnan(z), NULL, z) AS z,
    if(isnan(redshift), NULL, redshift) AS redshift)
FROM photometry
