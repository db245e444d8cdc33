-- uses: known_games
SELECT * FROM known_games WHERE attendance IS NOT NULL
