-- uses: upsert_games, upsert_venues, upsert_weather
SELECT g.* EXCLUDE (action), city, state, latitude, longitude,
       temperature_f, precipitation, wind_speed
FROM upsert_games g
LEFT JOIN upsert_venues USING (venue_name)
LEFT JOIN upsert_weather USING (game_id)
