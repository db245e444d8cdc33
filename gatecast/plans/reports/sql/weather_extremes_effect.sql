-- uses: base_view
WITH judged AS (
    SELECT *, avg(attendance) OVER (PARTITION BY home_team_id) AS baseline,
           (precipitation_mm >= 1) IS TRUE AS wet, (temperature_f <= 10) IS TRUE AS cold,
           (temperature_f > 90) IS TRUE AS hot, wet OR cold OR hot AS extreme,
           NOT extreme AND precipitation_mm + temperature_f IS NULL AS "unknown",
           NOT extreme AND NOT "unknown" AS ordinary
    FROM base_view)
SELECT weather_kind, count(*) AS games, avg(attendance) AS avg_attendance,
       avg(baseline) AS avg_baseline,
       avg(attendance / baseline) FILTER (baseline > 0) AS avg_relative_attendance
FROM judged UNPIVOT (applies FOR weather_kind IN (wet, cold, hot, extreme, "unknown", ordinary))
WHERE applies
GROUP BY weather_kind
