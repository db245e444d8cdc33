-- One row per game and measure, in the order in which ties between measures are settled.
-- uses: base_view
SELECT game_id, home_team, weekend_flag, attendance, unnest([0, 1, 2, 3, 4, 5]) AS measure_no,
       unnest(['attendance', 'temperature_f', 'precipitation_mm', 'wind_kmh',
               'home_win_pct_10', 'away_win_pct_10']) AS measure,
       unnest([attendance, temperature_f, precipitation_mm, wind_kmh,
               home_win_pct_10, away_win_pct_10]::DOUBLE[]) AS amount
FROM base_view
