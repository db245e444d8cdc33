-- uses: base_view
SELECT home_team,
       CASE WHEN temperature_f <= 60 THEN '<60' WHEN temperature_f <= 70 THEN '60-70'
            WHEN temperature_f <= 80 THEN '70-80' WHEN temperature_f <= 90 THEN '80-90'
            ELSE '90+' END AS temp_bucket,
       count(*) AS games, avg(attendance) AS avg_attendance
FROM base_view
WHERE temperature_f > 0 AND temperature_f <= 120
GROUP BY ALL
