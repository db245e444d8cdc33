-- uses: accepted_entries, stored_games
SELECT game_id, game_date, home_team, away_team, venue_name, attendance, home_score, away_score,
       start_time,
       CASE WHEN game_id IN (SELECT game_id FROM fact_game) THEN 'updated' ELSE 'inserted' END
           AS action
FROM accepted_entries
WHERE is_last
UNION ALL
SELECT game_id, game_date, home_team, away_team, venue_name, attendance, home_score, away_score,
       start_time, 'kept'
FROM stored_games ANTI JOIN accepted_entries USING (game_id)
