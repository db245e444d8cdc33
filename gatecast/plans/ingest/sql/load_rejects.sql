-- uses: landed_documents, listed_entries, feed_results
SELECT source_table, doc_id, -1 AS entry_no, CAST(NULL AS BIGINT) AS game_id, 'unreadable' AS reason
FROM landed_documents
WHERE body IS NULL
UNION ALL
SELECT 'schedule_docs', e.doc_id, entry_no, e.game_id,
       CASE WHEN e.game_id IS NULL THEN 'no_game_id'
            WHEN coalesce(start_text, '') = '' THEN 'no_start_time'
            WHEN start_time IS NULL THEN 'bad_start_time'
            WHEN f.game_id IS NULL THEN 'no_feed'
            WHEN coalesce(attendance, 0) <= 0 THEN 'no_attendance' END AS reason
FROM listed_entries e
LEFT JOIN feed_results f ON f.game_id = e.game_id
WHERE reason IS NOT NULL
