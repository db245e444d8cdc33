-- A team is its stored id or, if the load brings it, its name.
-- uses: build_features, upsert_games
WITH results AS (
    SELECT u.game_id, u.game_date, u.attendance, unnest(['home', 'away']) AS side,
           unnest([coalesce('name ' || home_team, 'id ' || home_team_id),
                   coalesce('name ' || away_team, 'id ' || away_team_id)]) AS team,
           unnest([u.home_score > u.away_score, u.away_score > u.home_score])::INTEGER AS win
    FROM upsert_games u LEFT JOIN fact_game USING (game_id)
    WHERE u.attendance > 0 AND u.home_score IS NOT NULL AND u.away_score IS NOT NULL
      AND game_date BETWEEN '2025-03-20' AND '2025-10-05'
), form AS (
    SELECT *,
           round(avg(win) OVER (history ROWS 5 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_5,
           round(avg(win) OVER (history ROWS 10 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_10,
           round(avg(win) OVER (history ROWS 20 PRECEDING EXCLUDE CURRENT ROW), 3) AS last_20
    FROM results
    WINDOW history AS (PARTITION BY team ORDER BY game_date, game_id, side DESC)
), refreshed AS (
    SELECT game_id, h.game_date, h.attendance,
           h.last_5 AS home_win_pct_5, h.last_10 AS home_win_pct_10, h.last_20 AS home_win_pct_20,
           a.last_5 AS away_win_pct_5, a.last_10 AS away_win_pct_10, a.last_20 AS away_win_pct_20
    FROM form h JOIN form a USING (game_id)
    WHERE h.side = 'home' AND a.side = 'away'
)
SELECT game_id,
       CASE WHEN game_id IN (SELECT game_id FROM build_features) THEN 'changed' ELSE 'added' END
           AS change_kind,
       * EXCLUDE (game_id)
FROM (SELECT * FROM refreshed
      EXCEPT SELECT game_id, game_date, attendance, COLUMNS('win_pct') FROM build_features)
UNION ALL BY NAME
SELECT game_id, 'removed' AS change_kind FROM build_features ANTI JOIN refreshed USING (game_id)
