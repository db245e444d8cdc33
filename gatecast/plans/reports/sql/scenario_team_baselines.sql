-- uses: base_view
SELECT home_team, count(*) AS games, avg(attendance) AS avg_attendance,
       avg(abs(attendance - team_mean)) AS mean_abs_deviation,
       coalesce(avg(temperature_f), 68) AS avg_temp_f,
       coalesce(avg(precipitation_mm), 0) AS avg_precipitation_mm,
       coalesce(avg(home_win_pct_10), 0.5) AS avg_win_pct
FROM (SELECT *, avg(attendance) OVER (PARTITION BY home_team) AS team_mean FROM base_view)
GROUP BY home_team
