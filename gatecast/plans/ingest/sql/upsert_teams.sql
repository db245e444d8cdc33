-- uses: accepted_entries
SELECT team_name,
       coalesce(s.team_id, (SELECT coalesce(max(team_id), 0) FROM dim_team)
                + row_number() OVER (PARTITION BY s.team_id ORDER BY team_name)) AS team_id,
       CASE WHEN n.used THEN 'PRO' ELSE league END AS league,
       CASE WHEN s.team_id IS NULL THEN 'inserted' WHEN n.used THEN 'updated' ELSE 'kept' END
           AS action
FROM dim_team s
FULL JOIN (SELECT DISTINCT unnest([home_team, away_team]) AS team_name, true AS used
           FROM accepted_entries) n USING (team_name)
