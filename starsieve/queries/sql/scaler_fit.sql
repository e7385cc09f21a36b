-- uses: valid_rows, scaler
SELECT series AS feature, n, mean, scale FROM scaler
