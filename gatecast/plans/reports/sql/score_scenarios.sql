-- uses: assessed_scenarios
SELECT scenario_id, home_team, 1 + list_sum(effects) AS multiplier,
       greatest(0, avg_attendance * multiplier) AS pred_attendance,
       greatest(0, pred_attendance - 1.96 * mean_abs_deviation) AS lo95,
       pred_attendance + 1.96 * mean_abs_deviation AS hi95
FROM assessed_scenarios
WHERE reason IS NULL
