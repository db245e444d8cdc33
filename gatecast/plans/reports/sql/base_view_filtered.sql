-- uses: base_view
SELECT * FROM base_view
WHERE game_date BETWEEN '2025-04-15' AND '2025-10-12' AND weekend_flag AND indoor_flag
  AND coalesce(temperature_f BETWEEN 50 AND 80, true)
