SELECT model_name, demand_band, count(*) AS games, avg(attendance) AS avg_attendance,
       avg(pred_attendance) AS avg_pred_attendance,
       avg(attendance) - avg(pred_attendance) AS mean_residual,
       avg((pred_attendance < attendance)::INTEGER) AS under_share
FROM (SELECT *, CASE WHEN attendance <= quantile_cont(attendance, 0.15) OVER model THEN 'Low Demand'
                     WHEN attendance >= quantile_cont(attendance, 0.85) OVER model
                         THEN 'High Demand'
                     ELSE 'Normal' END AS demand_band
      FROM fact_attendance_forecast JOIN fact_game USING (game_id)
      WHERE pred_attendance IS NOT NULL AND attendance > 0
      WINDOW model AS (PARTITION BY model_name))
GROUP BY model_name, demand_band
