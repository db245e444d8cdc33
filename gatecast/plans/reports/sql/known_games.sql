-- Games whose date, teams and venue are all known, with their weather and features.
-- uses: stored_games, build_features
SELECT game_id, g.game_date, g.attendance, g.home_team_id, g.away_team_id, g.venue_id,
       home_team, away_team, venue_name, city, state, indoor_flag IS TRUE AS indoor_flag,
       w.temperature_f, w.precipitation AS precipitation_mm, w.wind_speed AS wind_kmh,
       f.day_of_week, f.weekend_flag, f.month, home_win_pct_10, away_win_pct_10
FROM stored_games g
LEFT JOIN fact_weather w USING (game_id)
LEFT JOIN build_features f USING (game_id)
WHERE g.game_date IS NOT NULL AND home_team || away_team || venue_name IS NOT NULL
