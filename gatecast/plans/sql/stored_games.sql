-- Every stored game with its dimensions, which are null where an id has no row.
SELECT g.*, d.* EXCLUDE (date_id), h.team_name AS home_team, a.team_name AS away_team,
       v.* EXCLUDE (venue_id)
FROM fact_game g
LEFT JOIN dim_date d ON d.date_id = g.date_id
LEFT JOIN dim_team h ON h.team_id = g.home_team_id
LEFT JOIN dim_team a ON a.team_id = g.away_team_id
LEFT JOIN dim_venue v ON v.venue_id = g.venue_id
