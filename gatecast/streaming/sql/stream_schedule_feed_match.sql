-- uses: schedule_entries, feed_results
SELECT game_id, start_time, attendance,
       CASE WHEN start_time IS NULL THEN 'unscheduled' WHEN doc_id IS NULL THEN 'awaiting_feed'
            WHEN attendance > 0 THEN 'ready' ELSE 'no_attendance' END AS load_status
FROM (SELECT game_id, last(start_time ORDER BY fetched_at, doc_id, entry_no) AS start_time
      FROM schedule_entries GROUP BY game_id)
FULL JOIN feed_results USING (game_id)
