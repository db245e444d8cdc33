-- uses: known_games
SELECT game_date, count(*) AS games, avg(pred_attendance) AS avg_pred_attendance,
       avg(lo95) AS avg_lo95, avg(hi95) AS avg_hi95, max(run_ts_utc) AS latest_run
FROM (SELECT *
      FROM (FROM forecast_publications UNION ALL BY NAME FROM fact_attendance_forecast)
      QUALIFY row_number() OVER (
          PARTITION BY game_id, model_name
          ORDER BY publication_id IS NULL, run_ts_utc DESC, publication_id DESC) = 1)
JOIN known_games USING (game_id)
GROUP BY game_date
