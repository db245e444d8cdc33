-- uses: known_games
SELECT f.*, g.* EXCLUDE (game_id, attendance, home_team_id, away_team_id, venue_id, month),
       attendance
FROM fact_attendance_forecast f JOIN known_games g USING (game_id)
