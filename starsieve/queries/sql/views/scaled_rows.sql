-- uses: scaled_cells
SELECT * FROM scaled_cells
PIVOT (max(scaled) FOR name IN (alpha_scaled, delta_scaled, u_scaled, g_scaled, r_scaled,
                                i_scaled, z_scaled, class_code_scaled))
