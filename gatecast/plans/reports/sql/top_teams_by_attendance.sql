-- uses: base_view
SELECT CAST(row_number() OVER (ORDER BY avg(attendance) DESC, home_team) AS INTEGER) AS team_rank,
       home_team, count(*) AS games, avg(attendance) AS avg_attendance,
       stddev_samp(attendance) AS std_attendance
FROM base_view
GROUP BY home_team
QUALIFY team_rank <= 12
