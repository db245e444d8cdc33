-- uses: game_weather_nearest_hour
SELECT * FROM game_weather_nearest_hour
