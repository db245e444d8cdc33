-- uses: export_time_splits, train_categories
SELECT input_name, count(*) - count(number) AS null_rows, count(DISTINCT number) AS distinct_values,
       median(number) AS numeric_fill, CAST(NULL AS VARCHAR) AS category_fill
FROM (SELECT unnest(['temperature_f', 'precipitation_mm', 'wind_kmh',
                     'home_win_pct_10', 'away_win_pct_10', 'month']) AS input_name,
             unnest([temperature_f, precipitation_mm, wind_kmh,
                     home_win_pct_10, away_win_pct_10, month]::DOUBLE[]) AS number
      FROM export_time_splits WHERE split_name = 'train')
GROUP BY input_name
UNION ALL
SELECT input_name,
       (SELECT count(*) FROM export_time_splits WHERE split_name = 'train')
           - CAST(coalesce(sum(games), 0) AS BIGINT),
       count(category), NULL, first(category ORDER BY games DESC, slot)
FROM unnest(['day_of_week', 'weekend_flag', 'home_team_id', 'away_team_id', 'venue_id'])
     AS inputs(input_name)
LEFT JOIN train_categories USING (input_name)
GROUP BY input_name
