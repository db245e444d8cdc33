-- Every game listed in a readable schedule, usable or not.
-- uses: landed_documents
SELECT doc_id, CAST(place - 1 AS INTEGER) AS entry_no, fetched_at,
       CASE WHEN regexp_full_match(game ->> '$.gamePk', '\s*[+-]?\d+\s*')
            THEN nullif(TRY_CAST(game ->> '$.gamePk' AS BIGINT), 0) END AS game_id,
       CASE WHEN json_type(game, '$.gameDate') NOT IN ('OBJECT', 'ARRAY')
            THEN game ->> '$.gameDate' END AS start_text,
       CASE WHEN regexp_full_match(start_text,
                                   '\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)')
            THEN make_timestamp(epoch_us(TRY_CAST(start_text AS TIMESTAMPTZ))) END AS start_time,
       coalesce(game ->> '$.teams.home.team.name', 'Unknown Home') AS home_team,
       coalesce(game ->> '$.teams.away.team.name', 'Unknown Away') AS away_team,
       coalesce(game ->> '$.venue.name', 'Unknown Venue') AS venue_name,
       TRY_CAST(game ->> '$.venue.id' AS BIGINT) AS venue_source_id
FROM (SELECT doc_id, fetched_at, unnest(games) AS game, generate_subscripts(games, 1) AS place
      FROM (SELECT *, json_extract(body, '$.dates[*].games[*]') AS games
            FROM landed_documents WHERE source_table = 'schedule_docs'))
