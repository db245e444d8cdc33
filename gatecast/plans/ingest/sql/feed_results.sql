-- uses: landed_documents
SELECT game_id, doc_id,
       TRY_CAST(regexp_extract(replace(crowd, ',', ''), '^\s*([+-]?\d+)\s*$', 1) AS INTEGER)
           AS attendance,
       TRY_CAST(regexp_extract(home, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS home_score,
       TRY_CAST(regexp_extract(away, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS away_score
FROM (SELECT game_pk AS game_id, doc_id,
             body ->> '$.gameData.gameInfo.attendance' AS crowd,
             body ->> '$.liveData.linescore.teams.home.runs' AS home,
             body ->> '$.liveData.linescore.teams.away.runs' AS away
      FROM landed_documents
      WHERE source_table = 'feed_docs' AND body IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY fetched_at DESC, doc_id DESC) = 1)
