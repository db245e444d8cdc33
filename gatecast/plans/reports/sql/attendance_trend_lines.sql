-- uses: game_measures
SELECT measure AS driver, CASE WHEN weekend_flag THEN 'Weekend' ELSE 'Weekday' END AS game_type,
       count(*) AS games,
       nullif(regr_slope(attendance, amount), 'NaN') AS slope,
       nullif(regr_intercept(attendance, amount), 'NaN') AS intercept,
       nullif(corr(attendance, amount), 'NaN') ** 2 AS r2
FROM game_measures
WHERE measure IN ('temperature_f', 'home_win_pct_10')
  AND amount IS NOT NULL AND weekend_flag IS NOT NULL
GROUP BY measure, weekend_flag
