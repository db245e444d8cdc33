-- Every landed document once. Its body is null unless it is a well-formed JSON object.
SELECT DISTINCT source_table, doc_id, fetched_at, game_pk, latitude, longitude,
       CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END
           AS body
FROM (SELECT 'schedule_docs' AS source_table, * FROM schedule_docs
      UNION ALL BY NAME SELECT 'feed_docs' AS source_table, * FROM feed_docs
      UNION ALL BY NAME SELECT 'venue_docs' AS source_table, * FROM venue_docs
      UNION ALL BY NAME SELECT 'weather_docs' AS source_table, * FROM weather_docs)
