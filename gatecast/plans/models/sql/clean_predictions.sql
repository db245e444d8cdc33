-- The stored predictions without repeats, with null for those that are not finite.
SELECT *, attendance - pred_attendance AS residual
FROM (SELECT DISTINCT * REPLACE (CASE WHEN isfinite(pred_attendance) THEN pred_attendance END
                                 AS pred_attendance)
      FROM model_predictions)
