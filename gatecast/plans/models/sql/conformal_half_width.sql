-- uses: validation_residuals
SELECT model_name, count(*) AS valid_games, quantile_cont(abs(residual), 0.95) AS q95
FROM validation_residuals
WHERE residual IS NOT NULL
GROUP BY model_name
