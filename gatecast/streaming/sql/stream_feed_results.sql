-- uses: feed_results, landed_documents
SELECT game_id, doc_id, fetched_at, versions, attendance, home_score, away_score
FROM feed_results
JOIN (SELECT game_pk AS game_id, max(fetched_at) AS fetched_at, count(*) AS versions
      FROM landed_documents
      WHERE source_table = 'feed_docs' AND body IS NOT NULL
      GROUP BY game_pk) USING (game_id)
