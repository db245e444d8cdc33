-- uses: game_weather_nearest_hour
SELECT game_id, temperature_f, precipitation, wind_speed,
       CASE WHEN game_id IN (SELECT game_id FROM fact_weather) THEN 'updated' ELSE 'inserted' END
           AS action
FROM game_weather_nearest_hour
UNION ALL
SELECT *, 'kept' FROM fact_weather ANTI JOIN game_weather_nearest_hour USING (game_id)
