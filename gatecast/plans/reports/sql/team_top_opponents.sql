-- uses: base_view
SELECT home_team, away_team,
       CAST(row_number() OVER (PARTITION BY home_team ORDER BY avg(attendance) DESC, away_team)
            AS INTEGER) AS opponent_rank,
       count(*) AS games, avg(attendance) AS avg_attendance
FROM base_view
GROUP BY home_team, away_team
QUALIFY opponent_rank <= 10
