-- uses: season_results
WITH form AS (
    SELECT game_id, side,
           round(avg(win) OVER (history ROWS 5 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_5,
           round(avg(win) OVER (history ROWS 10 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_10,
           round(avg(win) OVER (history ROWS 20 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_20
    FROM season_results
    WINDOW history AS (PARTITION BY team_id ORDER BY game_date, game_id, side DESC)
)
SELECT game_id, game_date, CAST(year(game_date) AS INTEGER) AS season,
       home_team_id, away_team_id, venue_id, attendance, day_of_week, weekend_flag,
       CAST(month(game_date) AS INTEGER) AS month, start_time AS start_time_utc,
       temperature_f, precipitation AS precipitation_mm, wind_speed AS wind_kmh,
       h.last_5 AS home_win_pct_5, h.last_10 AS home_win_pct_10, h.last_20 AS home_win_pct_20,
       a.last_5 AS away_win_pct_5, a.last_10 AS away_win_pct_10, a.last_20 AS away_win_pct_20
FROM (SELECT * FROM form WHERE side = 'home') h
JOIN (SELECT * FROM form WHERE side = 'away') a USING (game_id)
JOIN fact_game USING (game_id)
JOIN dim_date USING (date_id)
LEFT JOIN fact_weather USING (game_id)
