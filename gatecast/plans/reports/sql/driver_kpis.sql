-- uses: base_view
SELECT count(*) AS games, avg(attendance) AS avg_attendance,
       avg(temperature_f) AS avg_temperature_f,
       avg(home_win_pct_10) AS avg_home_win_pct_10
FROM base_view
