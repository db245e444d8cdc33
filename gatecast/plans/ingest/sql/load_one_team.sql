-- uses: accepted_entries, weather_readings
WITH chosen AS (
    SELECT *, row_number() OVER (ORDER BY fetched_at DESC, doc_id DESC, entry_no DESC) AS age
    FROM accepted_entries
    WHERE game_date BETWEEN '2025-09-20' AND '2025-10-15'
      AND (regexp_full_match(home_team, '(?i)\s*quillhaven lamplighters\s*')
           OR regexp_full_match(away_team, '(?i)\s*quillhaven lamplighters\s*'))
), places AS (
    SELECT venue_name,
           coalesce(any_value(c.latitude ORDER BY age), any_value(s.latitude)) AS latitude,
           coalesce(any_value(c.longitude ORDER BY age), any_value(s.longitude)) AS longitude
    FROM chosen c LEFT JOIN dim_venue s USING (venue_name)
    GROUP BY venue_name
)
SELECT game_id, game_date, home_team, away_team, venue_name, attendance, home_score, away_score,
       start_time,
       CAST(round_even(temperature_c * 9 / 5 + 32, 0) AS INTEGER) AS temperature_f,
       CAST(round_even(precipitation_mm, 0) AS INTEGER) AS precipitation,
       CAST(round_even(wind_kmh, 0) AS INTEGER) AS wind_speed
FROM chosen
JOIN places p USING (venue_name)
LEFT JOIN weather_readings r
       ON r.latitude = p.latitude AND r.longitude = p.longitude
      AND CAST(reading_time AS DATE) BETWEEN CAST(start_time - INTERVAL 3 HOUR AS DATE)
                                         AND CAST(start_time + INTERVAL 3 HOUR AS DATE)
QUALIFY row_number() OVER (
    PARTITION BY game_id
    ORDER BY age,
             CASE WHEN date_trunc('hour', reading_time) = date_trunc('hour', start_time) THEN -1
                  ELSE abs(epoch_us(reading_time) - epoch_us(start_time)) END, reading_time) = 1
