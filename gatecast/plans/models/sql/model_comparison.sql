-- uses: regression_metrics, conformal_half_width, prediction_intervals
SELECT model_name, CAST(row_number() OVER (ORDER BY t.rmse, model_name) AS INTEGER) AS model_rank,
       v.mae AS valid_mae, v.rmse AS valid_rmse, v.r2 AS valid_r2, q95,
       t.mae AS test_mae, t.rmse AS test_rmse, t.r2 AS test_r2, test_coverage
FROM regression_metrics v
JOIN regression_metrics t USING (model_name)
JOIN conformal_half_width USING (model_name)
JOIN (SELECT model_name, avg(covered::INTEGER) AS test_coverage
      FROM prediction_intervals GROUP BY model_name) USING (model_name)
WHERE v.split_name = 'valid' AND t.split_name = 'test'
