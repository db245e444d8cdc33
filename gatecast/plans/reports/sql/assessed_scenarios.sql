-- Every scenario once, with its seven effects and, if it is invalid, the reason.
-- uses: scenario_team_baselines
SELECT *,
       [0,
        CASE day_of_week WHEN 'Monday' THEN -0.06 WHEN 'Tuesday' THEN -0.05
                         WHEN 'Wednesday' THEN -0.03 WHEN 'Thursday' THEN -0.01
                         WHEN 'Friday' THEN 0.05 WHEN 'Saturday' THEN 0.09
                         WHEN 'Sunday' THEN 0.04 END,
        CASE opponent_strength WHEN 'Lower' THEN -0.04 WHEN 'Average' THEN 0
                               WHEN 'Stronger' THEN 0.05 END,
        0.005 * (temp_f - avg_temp_f),
        -0.012 * greatest(0, precipitation_mm - avg_precipitation_mm),
        0.20 * (home_win_pct_10 - avg_win_pct),
        CASE WHEN promo THEN 0.06 ELSE 0 END]::DOUBLE[] AS effects,
       CASE WHEN games IS NULL THEN 'unknown_team'
            WHEN effects[2] IS NULL THEN 'bad_day_of_week'
            WHEN effects[3] IS NULL THEN 'bad_opponent_strength'
            WHEN (temp_f BETWEEN 20 AND 110) IS NOT TRUE THEN 'bad_temp_f'
            WHEN (precipitation_mm BETWEEN 0 AND 15) IS NOT TRUE THEN 'bad_precipitation_mm'
            WHEN (home_win_pct_10 BETWEEN 0 AND 1) IS NOT TRUE THEN 'bad_home_win_pct_10' END
                AS reason
FROM (SELECT DISTINCT * FROM scenarios) LEFT JOIN scenario_team_baselines USING (home_team)
