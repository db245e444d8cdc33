-- uses: stored_games, weather_readings
SELECT game_id,
       CASE WHEN g.latitude IS NULL OR g.longitude IS NULL THEN 'no_coords'
            WHEN reading_time IS NULL THEN 'no_reading'
            WHEN date_trunc('hour', reading_time) = date_trunc('hour', start_time) THEN 'same_hour'
            ELSE 'nearest' END AS match_kind,
       reading_time,
       CAST(round_even(temperature_c * 9 / 5 + 32, 0) AS INTEGER) AS temperature_f,
       CAST(round_even(precipitation_mm, 0) AS INTEGER) AS precipitation,
       CAST(round_even(wind_kmh, 0) AS INTEGER) AS wind_speed
FROM stored_games g
LEFT JOIN weather_readings r
       ON r.latitude = g.latitude AND r.longitude = g.longitude
      AND CAST(reading_time AS DATE) BETWEEN CAST(start_time - INTERVAL 3 HOUR AS DATE)
                                         AND CAST(start_time + INTERVAL 3 HOUR AS DATE)
WHERE game_id NOT IN (SELECT game_id FROM fact_weather w
                      WHERE coalesce(w.temperature_f, w.precipitation, w.wind_speed) IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY CASE WHEN match_kind = 'same_hour' THEN -1
                  ELSE abs(epoch_us(reading_time) - epoch_us(start_time)) END, reading_time) = 1
