-- uses: export_time_splits
WITH train AS (
    SELECT * FROM export_time_splits WHERE split_name = 'train'
), predicted AS (
    SELECT *, CASE WHEN usual IS NULL THEN 'overall' ELSE 'team_day' END AS basis,
           coalesce(usual, (SELECT avg(attendance) FROM train)) AS pred_attendance
    FROM export_time_splits
    LEFT JOIN (SELECT home_team_id, weekend_flag, avg(attendance) AS usual FROM train GROUP BY ALL)
         USING (home_team_id, weekend_flag)
)
SELECT game_id, game_date, attendance, basis, pred_attendance,
       greatest(0, pred_attendance - q) AS lo95, pred_attendance + q AS hi95
FROM (SELECT *, (SELECT quantile_cont(abs(attendance - pred_attendance), 0.95)
                 FROM predicted WHERE split_name = 'valid') AS q
      FROM predicted)
WHERE split_name = 'test'
