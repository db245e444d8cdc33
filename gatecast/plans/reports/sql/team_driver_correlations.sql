-- uses: game_measures
SELECT home_team, measure AS driver, count(amount) AS pairs,
       nullif(corr(attendance, amount), 'NaN') AS correlation
FROM game_measures
WHERE measure <> 'attendance'
GROUP BY home_team, measure
