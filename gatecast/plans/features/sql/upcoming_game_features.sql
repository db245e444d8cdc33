-- uses: schedule_entries, played_results
WITH scheduled AS (
    SELECT * FROM schedule_entries
    QUALIFY row_number() OVER (PARTITION BY game_id
                               ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC) = 1
), teams AS (
    SELECT team_id, team_name,
           round(list_avg(list(win ORDER BY game_date DESC, game_id DESC, side)[:10]), 3) AS form
    FROM dim_team
    LEFT JOIN (SELECT * FROM played_results WHERE game_date < '2025-10-20') USING (team_id)
    GROUP BY team_id, team_name
)
SELECT game_id, game_date, h.team_id AS home_team_id, a.team_id AS away_team_id, venue_id,
       dayname(game_date) AS day_of_week, isodow(game_date) >= 6 AS weekend_flag,
       CAST(month(game_date) AS INTEGER) AS month,
       h.form AS home_win_pct_10, a.form AS away_win_pct_10
FROM scheduled
LEFT JOIN teams h ON h.team_name = home_team
LEFT JOIN teams a ON a.team_name = away_team
LEFT JOIN dim_venue USING (venue_name)
WHERE game_date >= '2025-10-20'
