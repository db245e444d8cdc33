-- uses: base_view
SELECT home_team,
       CASE WHEN home_win_pct_10 <= 0.3 THEN 'Low' WHEN home_win_pct_10 <= 0.5 THEN 'Below Avg'
            WHEN home_win_pct_10 <= 0.7 THEN 'Above Avg' ELSE 'High' END AS win_bucket,
       count(*) AS games, avg(attendance) AS avg_attendance
FROM base_view
WHERE home_win_pct_10 > 0
GROUP BY ALL
