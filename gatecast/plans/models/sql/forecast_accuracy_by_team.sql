SELECT model_name, team_name AS home_team, count(*) AS games,
       avg(attendance - pred_attendance) AS mean_residual,
       avg(abs(attendance - pred_attendance)) AS mae,
       sqrt(avg((attendance - pred_attendance) ** 2)) AS rmse,
       avg((attendance BETWEEN lo95 AND hi95)::INTEGER) FILTER (lo95 + hi95 IS NOT NULL) AS coverage
FROM fact_attendance_forecast
JOIN fact_game USING (game_id)
JOIN dim_team ON team_id = home_team_id
WHERE pred_attendance IS NOT NULL AND attendance > 0
GROUP BY model_name, team_name
