-- uses: stored_games
SELECT game_id, game_date,
       CASE WHEN game_date IS NULL THEN 'no_date'
            WHEN home_team IS NULL THEN 'no_home_team'
            WHEN away_team IS NULL THEN 'no_away_team'
            WHEN venue_name IS NULL THEN 'no_venue'
            WHEN attendance IS NULL THEN 'no_attendance' END AS view_reason,
       CASE WHEN game_date IS NULL THEN 'no_date'
            WHEN game_date NOT BETWEEN '2025-03-20' AND '2025-10-05' THEN 'out_of_range'
            WHEN coalesce(attendance, 0) <= 0 THEN 'no_attendance'
            WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score' END AS feature_reason
FROM stored_games
WHERE coalesce(view_reason, feature_reason) IS NOT NULL
