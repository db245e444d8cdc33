-- uses: assessed_scenarios
SELECT scenario_id, submitted_at, home_team, day_of_week, opponent_strength, temp_f,
       precipitation_mm, home_win_pct_10, promo, reason
FROM assessed_scenarios
WHERE reason IS NOT NULL
