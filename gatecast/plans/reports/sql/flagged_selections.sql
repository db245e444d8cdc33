-- Forecasts flagged within each of three kinds of selection: all of them, each home team's, and
-- the example filter.
-- uses: forecast_view
WITH selections AS (
    SELECT 'all' AS scope, '' AS team, * FROM forecast_view
    UNION ALL
    SELECT 'team', home_team, * FROM forecast_view
    UNION ALL
    SELECT 'filtered', '', * FROM forecast_view
    WHERE home_team = 'Quillhaven Lamplighters' AND game_date BETWEEN '2025-08-05' AND '2025-10-10'
      AND coalesce(temperature_f BETWEEN 0 AND 80, true)
)
SELECT *, hi95 - lo95 AS interval_width,
       (precipitation_mm >= 1 OR (temperature_f <= 10 AND weekend_flag IS NOT TRUE)) IS TRUE
           AS weather_risk_flag,
       CASE WHEN pred_attendance <= low THEN 'Low Demand'
            WHEN pred_attendance >= high THEN 'High Demand' ELSE 'Normal' END AS demand_flag,
       CASE WHEN weather_risk_flag THEN 'Weather Risk'
            WHEN demand_flag = 'High Demand' THEN 'High Crowd' ELSE 'Monitor' END AS forecast_flag,
       (forecast_flag <> 'Monitor' OR pred_attendance >= high) IS TRUE AS is_priority
FROM selections
JOIN (SELECT scope, team, quantile_cont(pred_attendance, 0.15) AS low,
             quantile_cont(pred_attendance, 0.85) AS high
      FROM selections GROUP BY scope, team) USING (scope, team)
