-- uses: schedule_entries, feed_results, venue_lookup
SELECT e.doc_id, entry_no, fetched_at, game_id, game_date, home_team, away_team, venue_name,
       attendance, home_score, away_score, start_time, latitude, longitude, city, state,
       row_number() OVER (PARTITION BY game_id
                          ORDER BY fetched_at DESC, e.doc_id DESC, entry_no DESC) = 1 AS is_last
FROM schedule_entries e
JOIN feed_results USING (game_id)
LEFT JOIN venue_lookup USING (venue_source_id)
WHERE attendance > 0
