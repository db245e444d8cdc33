-- uses: flagged_selections
SELECT game_id, model_name, pred_attendance, interval_width, weather_risk_flag, demand_flag,
       forecast_flag
FROM flagged_selections
WHERE scope = 'filtered'
