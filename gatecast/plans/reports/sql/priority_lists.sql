-- The priority list of every selection.
-- uses: flagged_selections
SELECT scope,
       CAST(row_number() OVER (PARTITION BY scope, team
                               ORDER BY forecast_flag, pred_attendance DESC NULLS LAST,
                                        game_id, model_name) AS INTEGER) AS priority_rank,
       game_id, model_name, game_date, home_team, away_team, venue_name,
       pred_attendance, lo95, hi95, forecast_flag
FROM (SELECT * FROM flagged_selections
      QUALIFY is_priority OR NOT bool_or(is_priority) OVER (PARTITION BY scope, team))
QUALIFY priority_rank <= 12
