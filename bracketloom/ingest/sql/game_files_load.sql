-- uses: loaded_games
SELECT * EXCLUDE (stage) FROM loaded_games WHERE stage = 2
