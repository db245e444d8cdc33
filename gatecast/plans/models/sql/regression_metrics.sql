-- uses: clean_predictions
SELECT model_name, split_name, count(*) AS games, avg(abs(residual)) AS mae,
       sqrt(avg(residual ** 2)) AS rmse,
       CASE WHEN count(DISTINCT attendance) > 1
            THEN 1 - sum(residual ** 2) / (count(*) * var_pop(attendance)) END AS r2
FROM clean_predictions
WHERE residual IS NOT NULL
GROUP BY model_name, split_name
