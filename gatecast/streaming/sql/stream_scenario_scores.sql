-- uses: assessed_scenarios, score_scenarios
SELECT scenario_id, submitted_at,
       CASE WHEN reason IS NULL THEN 'scored' WHEN reason = 'unknown_team' THEN reason
            ELSE 'bad_input' END AS outcome,
       pred_attendance, lo95, hi95
FROM assessed_scenarios LEFT JOIN score_scenarios USING (scenario_id)
