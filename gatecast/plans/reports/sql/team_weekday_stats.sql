-- uses: base_view
SELECT home_team, day_of_week, count(*) AS games, avg(attendance) AS avg_attendance,
       quantile_cont(attendance, 0.5) AS median_attendance,
       CAST(row_number() OVER (PARTITION BY home_team ORDER BY avg(attendance) DESC, day_of_week)
            AS INTEGER) AS day_rank
FROM base_view
WHERE day_of_week IS NOT NULL
GROUP BY home_team, day_of_week
