-- uses: game_measures
WITH names AS (
    SELECT ['attendance', 'temperature_f', 'precipitation_mm', 'wind_kmh',
            'home_win_pct_10', 'away_win_pct_10'] AS measures
), cells AS (
    SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.amount + b.amount) AS pairs,
           nullif(corr(a.amount, b.amount), 'NaN') AS correlation
    FROM game_measures a JOIN game_measures b USING (game_id)
    GROUP BY a.measure, b.measure
)
SELECT measure_a, measure_b, coalesce(pairs, 0) AS pairs, correlation
FROM (SELECT measure_a, unnest(measures) AS measure_b
      FROM (SELECT unnest(measures) AS measure_a, measures FROM names))
LEFT JOIN cells USING (measure_a, measure_b)
