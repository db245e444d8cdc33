-- uses: upsert_games, accepted_entries
SELECT g.* EXCLUDE (action), doc_id
FROM upsert_games g
LEFT JOIN accepted_entries e ON e.game_id = g.game_id AND e.is_last
