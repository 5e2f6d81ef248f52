SELECT count(*) AS n_features, avg(abs(coefficient)) AS mean_abs, max(abs(coefficient)) AS max_abs,
       min(abs(coefficient)) AS min_abs, stddev_pop(coefficient) AS std
FROM saved_coefficients WHERE coef_row = 0
