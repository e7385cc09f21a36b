-- uses: observations
SELECT obj_id, count(*) AS n_rows,
       count(DISTINCT (alpha, delta, u, g, r, i, z, run_id, rerun_id, cam_col, field_id,
                       spec_obj_id, class, redshift, plate, mjd, fiber_id)) AS n_versions,
       count(DISTINCT spec_obj_id) AS n_spectra, min(row_id) AS first_row_id
FROM observations WHERE obj_id IS NOT NULL GROUP BY obj_id HAVING n_rows > 1
