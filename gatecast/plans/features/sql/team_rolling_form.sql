-- uses: played_results
SELECT game_id, side, team_id, game_date, win,
       avg(win) OVER (history ROWS 5 PRECEDING EXCLUDE CURRENT ROW) AS win_pct_5,
       avg(win) OVER (history ROWS 10 PRECEDING EXCLUDE CURRENT ROW) AS win_pct_10,
       avg(win) OVER (history ROWS 20 PRECEDING EXCLUDE CURRENT ROW) AS win_pct_20
FROM played_results
WINDOW history AS (PARTITION BY team_id ORDER BY game_date, game_id, side DESC)
