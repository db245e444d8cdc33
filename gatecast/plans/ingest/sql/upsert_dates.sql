-- uses: accepted_entries
SELECT game_date,
       coalesce(s.date_id, (SELECT coalesce(max(date_id), 0) FROM dim_date)
                + row_number() OVER (PARTITION BY s.date_id ORDER BY game_date)) AS date_id,
       CASE WHEN n.used THEN dayname(game_date) ELSE day_of_week END AS day_of_week,
       CASE WHEN n.used THEN isodow(game_date) >= 6 ELSE weekend_flag END AS weekend_flag,
       CASE WHEN s.date_id IS NULL THEN false ELSE holiday_flag END AS holiday_flag,
       CASE WHEN s.date_id IS NULL THEN 'inserted' WHEN n.used THEN 'updated' ELSE 'kept' END
           AS action
FROM dim_date s
FULL JOIN (SELECT DISTINCT game_date, true AS used FROM accepted_entries) n USING (game_date)
