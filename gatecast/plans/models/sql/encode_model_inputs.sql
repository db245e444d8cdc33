-- uses: export_time_splits, imputation_statistics, train_categories
WITH learned AS (
    SELECT *,
           (SELECT map(list(input_name), list(numeric_fill)) FROM imputation_statistics) AS medians,
           (SELECT map(list(input_name), list(category_fill)) FROM imputation_statistics) AS modes
    FROM export_time_splits
)
SELECT game_id, split_name,
       coalesce(temperature_f, medians['temperature_f']) AS temperature_f,
       coalesce(precipitation_mm, medians['precipitation_mm']) AS precipitation_mm,
       coalesce(wind_kmh, medians['wind_kmh']) AS wind_kmh,
       coalesce(home_win_pct_10, medians['home_win_pct_10']) AS home_win_pct_10,
       coalesce(away_win_pct_10, medians['away_win_pct_10']) AS away_win_pct_10,
       coalesce(month, medians['month']) AS month,
       d.slot AS day_slot, w.slot AS weekend_slot, h.slot AS home_slot, a.slot AS away_slot,
       v.slot AS venue_slot,
       CAST(6 + (SELECT count(*) FROM train_categories) AS INTEGER) AS input_width
FROM learned
LEFT JOIN train_categories d
       ON d.input_name = 'day_of_week' AND d.category = coalesce(day_of_week, modes['day_of_week'])
LEFT JOIN train_categories w
       ON w.input_name = 'weekend_flag'
      AND w.category = coalesce(weekend_flag::VARCHAR, modes['weekend_flag'])
LEFT JOIN train_categories h ON h.input_name = 'home_team_id' AND h.category = home_team_id::VARCHAR
LEFT JOIN train_categories a ON a.input_name = 'away_team_id' AND a.category = away_team_id::VARCHAR
LEFT JOIN train_categories v ON v.input_name = 'venue_id' AND v.category = venue_id::VARCHAR
