-- uses: forecast_view
SELECT count(*) AS games, avg(pred_attendance) AS avg_pred_attendance,
       max(pred_attendance) AS max_pred_attendance, avg(hi95 - lo95) AS avg_interval_width,
       max(run_ts_utc) AS latest_run
FROM forecast_view
