-- uses: played_results
SELECT * FROM played_results WHERE game_date BETWEEN '2025-03-20' AND '2025-10-05'
