-- uses: clean_predictions, conformal_half_width
SELECT model_name, game_id, game_date, season, attendance, pred_attendance,
       CASE WHEN pred_attendance IS NOT NULL THEN greatest(0, pred_attendance - q95) END AS lo95,
       pred_attendance + q95 AS hi95,
       attendance BETWEEN lo95 AND hi95 AS covered
FROM clean_predictions JOIN conformal_half_width USING (model_name)
WHERE split_name = 'test'
