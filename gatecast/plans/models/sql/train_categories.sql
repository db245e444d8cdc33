-- How often each category occurs in the train split; its block and its place among the slots.
-- uses: export_time_splits
SELECT input_name, category, count(*) AS games,
       5 + (row_number() OVER (ORDER BY block, TRY_CAST(category AS BIGINT), category))::INTEGER
           AS slot
FROM (SELECT unnest(['day_of_week', 'weekend_flag', 'home_team_id', 'away_team_id', 'venue_id'])
                 AS input_name,
             unnest([1, 2, 3, 4, 5]) AS block,
             unnest([day_of_week, weekend_flag::VARCHAR, home_team_id::VARCHAR,
                     away_team_id::VARCHAR, venue_id::VARCHAR]) AS category
      FROM export_time_splits WHERE split_name = 'train')
WHERE category IS NOT NULL
GROUP BY input_name, block, category
