-- uses: upsert_games, accepted_entries
SELECT g.* EXCLUDE (action),
       CASE WHEN fetched_at < '2025-09-27' THEN 1 WHEN fetched_at < '2025-10-09' THEN 2
            WHEN fetched_at IS NOT NULL THEN 3 END AS batch_no
FROM upsert_games g
LEFT JOIN accepted_entries e ON e.game_id = g.game_id AND e.is_last
