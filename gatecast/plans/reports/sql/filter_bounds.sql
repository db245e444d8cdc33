-- uses: base_view, forecast_view
SELECT 'base' AS view_name, min(game_date) AS min_date, max(game_date) AS max_date,
       coalesce(min(temperature_f), 0)::DOUBLE AS min_temperature_f,
       coalesce(max(temperature_f), 40)::DOUBLE AS max_temperature_f
FROM base_view
UNION ALL
SELECT 'forecast', min(game_date), max(game_date),
       coalesce(min(temperature_f), 0), coalesce(max(temperature_f), 40)
FROM forecast_view
