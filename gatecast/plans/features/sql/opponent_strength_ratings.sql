-- uses: season_results
WITH RECURSIVE ratings AS (
    SELECT 0 AS iteration, team_id, count(*) AS games, avg(win) AS win_pct, avg(win) AS rating
    FROM season_results
    GROUP BY team_id
    UNION ALL
    SELECT iteration + 1, r.team_id, count(*), avg(win), avg(win) + 0.5 * (avg(rating) - 0.5)
    FROM season_results r JOIN ratings ON ratings.team_id = r.opponent_id
    WHERE iteration < 12
    GROUP BY iteration, r.team_id
)
SELECT team_id, games, win_pct, rating FROM ratings WHERE iteration = 12
