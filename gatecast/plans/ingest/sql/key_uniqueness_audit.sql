WITH copies(table_name, n) AS (
    SELECT 'dim_team', count(*) FROM dim_team GROUP BY team_name
    UNION ALL SELECT 'dim_date', count(*) FROM dim_date GROUP BY game_date
    UNION ALL SELECT 'dim_venue', count(*) FROM dim_venue GROUP BY venue_name
    UNION ALL SELECT 'fact_game', count(*) FROM fact_game GROUP BY game_id
    UNION ALL SELECT 'fact_weather', count(*) FROM fact_weather GROUP BY game_id
    UNION ALL SELECT 'fact_attendance_forecast', count(*) FROM fact_attendance_forecast
              GROUP BY game_id, model_name
    UNION ALL SELECT 'model_predictions', count(*) FROM model_predictions
              GROUP BY game_id, model_name
    UNION ALL SELECT 'feed_docs', count(*) FROM feed_docs GROUP BY game_pk
)
SELECT table_name, CAST(coalesce(sum(n), 0) AS BIGINT) AS row_count, count(n) AS distinct_keys,
       count(*) FILTER (n > 1) AS repeated_keys, coalesce(max(n), 0) AS max_rows_per_key,
       repeated_keys = 0 AS is_unique
FROM unnest(['dim_team', 'dim_date', 'dim_venue', 'fact_game', 'fact_weather',
             'fact_attendance_forecast', 'model_predictions', 'feed_docs']) AS audited(table_name)
LEFT JOIN copies USING (table_name)
GROUP BY table_name
