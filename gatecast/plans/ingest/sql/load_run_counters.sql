-- uses: listed_entries, schedule_entries, entry_weather
SELECT (SELECT count(*) FROM listed_entries) AS found,
       (SELECT count(*) FROM listed_entries) - (SELECT count(*) FROM schedule_entries)
           AS skipped_invalid,
       (SELECT count(*) FROM schedule_entries) - count(*) AS skipped_attendance,
       count(*) AS loaded,
       count(*) FILTER (match_kind = 'no_coords') AS missing_coords,
       count(*) FILTER (match_kind <> 'no_coords' AND temperature_f IS NULL
                        AND precipitation IS NULL AND wind_speed IS NULL) AS missing_weather
FROM entry_weather
