SELECT * FROM fitted_scaler
