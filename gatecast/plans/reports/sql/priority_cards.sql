-- uses: flagged_selections
SELECT CAST(row_number() OVER (ORDER BY pred_attendance DESC NULLS LAST, game_id, model_name)
            AS INTEGER) AS card_rank,
       game_id, model_name, game_date, home_team, away_team, venue_name,
       pred_attendance, lo95, hi95, forecast_flag
FROM (SELECT * FROM flagged_selections WHERE scope = 'all'
      QUALIFY forecast_flag <> 'Monitor' OR bool_and(forecast_flag = 'Monitor') OVER ())
QUALIFY card_rank <= 5
