-- uses: prediction_intervals
WITH published AS (
    SELECT game_id, 'random_forest_v1_conformal' AS model_name,
           TIMESTAMP '2025-10-20 12:00:00' AS run_ts_utc, 'conformal_95_valid' AS interval_method,
           CAST(round_even(coalesce(pred_attendance, 0), 0) AS BIGINT) AS pred_attendance,
           CAST(round_even(coalesce(lo95, 0), 0) AS BIGINT) AS lo95,
           CAST(round_even(coalesce(hi95, 0), 0) AS BIGINT) AS hi95
    FROM prediction_intervals p
    WHERE p.model_name = 'random_forest'
)
SELECT p.*, CASE WHEN s.run_ts_utc IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM published p LEFT JOIN fact_attendance_forecast s USING (game_id, model_name)
UNION ALL
SELECT *, 'kept' FROM fact_attendance_forecast ANTI JOIN published USING (game_id, model_name)
