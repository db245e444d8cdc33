-- uses: landed_documents
SELECT TRY_CAST(venue ->> '$.id' AS BIGINT) AS venue_source_id,
       TRY_CAST(coalesce(venue ->> '$.location.latitude',
                         venue ->> '$.location.defaultCoordinates.latitude') AS DOUBLE) AS latitude,
       TRY_CAST(coalesce(venue ->> '$.location.longitude',
                         venue ->> '$.location.defaultCoordinates.longitude') AS DOUBLE)
                             AS longitude,
       venue ->> '$.location.city' AS city,
       coalesce(nullif(venue ->> '$.location.state', ''), venue ->> '$.location.stateAbbrev')
           AS state
FROM (SELECT doc_id, fetched_at, unnest(venues) AS venue, generate_subscripts(venues, 1) AS place
      FROM (SELECT *, json_extract(body, '$.venues[*]') AS venues
            FROM landed_documents WHERE source_table = 'venue_docs'))
WHERE venue_source_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY venue_source_id
                           ORDER BY fetched_at DESC, doc_id DESC, place DESC) = 1
