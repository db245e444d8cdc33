-- Two rows for every played game of any season, one per side.
SELECT game_id, game_date, side,
       CASE side WHEN 'home' THEN home_team_id ELSE away_team_id END AS team_id,
       CASE side WHEN 'home' THEN away_team_id ELSE home_team_id END AS opponent_id,
       CAST(CASE side WHEN 'home' THEN home_score > away_score
                      ELSE away_score > home_score END AS INTEGER) AS win
FROM (SELECT *, unnest(['home', 'away']) AS side FROM fact_game JOIN dim_date USING (date_id))
WHERE attendance > 0 AND home_score IS NOT NULL AND away_score IS NOT NULL
