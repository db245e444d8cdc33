-- Every accepted entry with the weather at its own start, found by trying all candidates.
-- uses: accepted_entries, upsert_venues, weather_readings
SELECT e.*,
       CASE WHEN v.latitude IS NULL OR v.longitude IS NULL THEN 'no_coords'
            WHEN reading_time IS NULL THEN 'no_reading'
            WHEN date_trunc('hour', reading_time) = date_trunc('hour', start_time) THEN 'same_hour'
            ELSE 'nearest' END AS match_kind,
       reading_time,
       CAST(round_even(temperature_c * 9 / 5 + 32, 0) AS INTEGER) AS temperature_f,
       CAST(round_even(precipitation_mm, 0) AS INTEGER) AS precipitation,
       CAST(round_even(wind_kmh, 0) AS INTEGER) AS wind_speed
FROM accepted_entries e
JOIN upsert_venues v USING (venue_name)
LEFT JOIN weather_readings r
       ON r.latitude = v.latitude AND r.longitude = v.longitude
      AND CAST(reading_time AS DATE) BETWEEN CAST(start_time - INTERVAL 3 HOUR AS DATE)
                                         AND CAST(start_time + INTERVAL 3 HOUR AS DATE)
QUALIFY row_number() OVER (
    PARTITION BY e.doc_id, entry_no
    ORDER BY CASE WHEN match_kind = 'same_hour' THEN -1
                  ELSE abs(epoch_us(reading_time) - epoch_us(start_time)) END, reading_time) = 1
