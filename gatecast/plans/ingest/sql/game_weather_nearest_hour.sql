-- uses: entry_weather
SELECT game_id, start_time, match_kind, reading_time, temperature_f, precipitation, wind_speed
FROM entry_weather
WHERE is_last
