-- uses: landed_documents
SELECT latitude, longitude, try_strptime(moment ->> '$', '%Y-%m-%dT%H:%M') AS reading_time,
       CASE WHEN isfinite(TRY_CAST(celsius ->> '$' AS DOUBLE))
            THEN CAST(celsius ->> '$' AS DOUBLE) END AS temperature_c,
       CASE WHEN isfinite(TRY_CAST(rain ->> '$' AS DOUBLE))
            THEN CAST(rain ->> '$' AS DOUBLE) END AS precipitation_mm,
       CASE WHEN isfinite(TRY_CAST(wind ->> '$' AS DOUBLE))
            THEN CAST(wind ->> '$' AS DOUBLE) END AS wind_kmh,
       doc_id
FROM (SELECT doc_id, fetched_at, latitude, longitude,
             unnest(json_extract(body, '$.hourly.time[*]')) AS moment,
             generate_subscripts(json_extract(body, '$.hourly.time[*]'), 1) AS place,
             unnest(json_extract(body, '$.hourly.temperature_2m[*]')) AS celsius,
             unnest(json_extract(body, '$.hourly.precipitation[*]')) AS rain,
             unnest(json_extract(body, '$.hourly.windspeed_10m[*]')) AS wind
      FROM landed_documents WHERE source_table = 'weather_docs')
WHERE reading_time IS NOT NULL AND length(moment ->> '$') = 16
QUALIFY row_number() OVER (PARTITION BY latitude, longitude, reading_time
                           ORDER BY fetched_at DESC, doc_id DESC, place) = 1
