-- uses: clean_predictions
SELECT model_name, game_id, game_date, season, attendance, pred_attendance, residual
FROM clean_predictions
WHERE split_name = 'valid'
