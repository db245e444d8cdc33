-- uses: forecast_view
SELECT game_date, count(*) AS games, avg(pred_attendance) AS avg_pred_attendance,
       avg(lo95) AS avg_lo95, avg(hi95) AS avg_hi95
FROM forecast_view
GROUP BY game_date
