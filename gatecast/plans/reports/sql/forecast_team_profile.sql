-- uses: forecast_view
SELECT home_team, count(*) AS forecasts, count(attendance) AS with_attendance,
       min(game_date) AS first_date, max(game_date) AS last_date,
       avg(attendance) AS avg_attendance, stddev_samp(attendance) AS std_attendance,
       min(attendance) AS min_attendance, quantile_cont(attendance, 0.25) AS q25_attendance,
       quantile_cont(attendance, 0.5) AS median_attendance,
       quantile_cont(attendance, 0.75) AS q75_attendance, max(attendance) AS max_attendance,
       avg(attendance) FILTER (weekend_flag) AS weekend_avg,
       avg(attendance) FILTER (NOT weekend_flag) AS weekday_avg,
       weekend_avg - weekday_avg AS weekend_lift
FROM forecast_view
WHERE game_date BETWEEN '2024-10-01' AND '2025-10-10'
  AND coalesce(temperature_f BETWEEN 20 AND 100, true)
GROUP BY home_team
