-- uses: listed_entries
SELECT doc_id, entry_no, fetched_at, game_id, start_time, CAST(start_time AS DATE) AS game_date,
       home_team, away_team, venue_name, venue_source_id
FROM listed_entries
WHERE game_id IS NOT NULL AND start_time IS NOT NULL
