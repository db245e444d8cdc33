-- uses: base_view
SELECT home_team, CAST(row_number() OVER (ORDER BY home_team) AS INTEGER) AS list_position
FROM base_view
GROUP BY home_team
