-- uses: forecast_daily_trend, forecast_view
SELECT *
FROM forecast_daily_trend
JOIN (SELECT game_date, max(run_ts_utc) AS latest_run FROM forecast_view GROUP BY game_date)
     USING (game_date)
