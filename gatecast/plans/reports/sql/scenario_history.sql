-- uses: base_view, assessed_scenarios, score_scenarios
SELECT game_id, home_team,
       row_number() OVER (PARTITION BY home_team ORDER BY game_date, game_id) AS game_no,
       game_date, attendance, scenario_id, pred_attendance AS scenario_line
FROM base_view
JOIN (SELECT s.* FROM score_scenarios s JOIN assessed_scenarios USING (scenario_id)
      QUALIFY row_number() OVER (PARTITION BY s.home_team
                                 ORDER BY submitted_at DESC, scenario_id DESC) = 1)
     USING (home_team)
