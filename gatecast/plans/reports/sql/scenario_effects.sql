-- uses: assessed_scenarios
SELECT scenario_id, unnest([1, 2, 3, 4, 5, 6, 7]) AS factor_no,
       unnest(['Base Team Level', 'Day of Week', 'Opponent Strength', 'Temperature',
               'Precipitation', 'Recent Form', 'Promotion']) AS factor,
       unnest(effects) AS effect
FROM assessed_scenarios
WHERE reason IS NULL
