-- uses: base_view, top_teams_by_attendance
PIVOT (SELECT day_of_week,
              list_position(['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday',
                             'Sunday'], day_of_week) AS day_no,
              'team_' || team_rank AS team, attendance
       FROM base_view JOIN top_teams_by_attendance USING (home_team)
       WHERE day_no IS NOT NULL)
ON team IN ('team_1', 'team_2', 'team_3', 'team_4', 'team_5', 'team_6',
            'team_7', 'team_8', 'team_9', 'team_10', 'team_11', 'team_12')
USING avg(attendance)
GROUP BY day_of_week, day_no
