-- uses: played_results
SELECT team_id, len(wins) AS games, last_game_id, last_game_date,
       round(list_avg(wins[:5]), 3) AS win_pct_5,
       round(list_avg(wins[:10]), 3) AS win_pct_10,
       round(list_avg(wins[:20]), 3) AS win_pct_20
FROM (SELECT team_id, list(win ORDER BY game_date DESC, game_id DESC, side) AS wins,
             last(game_id ORDER BY game_date, game_id) AS last_game_id,
             max(game_date) AS last_game_date
      FROM played_results GROUP BY team_id)
