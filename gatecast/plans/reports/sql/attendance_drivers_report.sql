-- uses: base_view, top_teams_by_attendance, game_measures
WITH strongest AS (
    SELECT measure, corr(attendance, amount) AS correlation
    FROM game_measures
    WHERE measure <> 'attendance'
    GROUP BY measure, measure_no
    HAVING isfinite(correlation)
    ORDER BY abs(correlation) DESC, measure_no
    LIMIT 1
)
SELECT (SELECT home_team FROM top_teams_by_attendance WHERE team_rank = 1) AS top_team,
       (SELECT avg_attendance FROM top_teams_by_attendance WHERE team_rank = 1)
           AS top_team_attendance,
       avg(attendance) FILTER (NOT weekend_flag) AS weekday_avg,
       avg(attendance) FILTER (weekend_flag) AS weekend_avg,
       weekend_avg - weekday_avg AS weekend_lift,
       (SELECT measure FROM strongest) AS strongest_driver,
       (SELECT correlation FROM strongest) AS strongest_correlation
FROM base_view
