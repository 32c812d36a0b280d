-- uses: labelled_games, entry_seeds
WITH seeds AS (SELECT season, team_id, min(seed) AS seed FROM entry_seeds WHERE seed IS NOT NULL GROUP BY ALL)
SELECT least(w.seed, l.seed) AS better_seed, greatest(w.seed, l.seed) AS worse_seed, count() AS n_games,
    count() FILTER (w.seed < l.seed) AS better_wins,
    avg((w.seed < l.seed)::INT) FILTER (w.seed <> l.seed) AS better_win_rate
FROM labelled_games g
JOIN seeds w ON w.season = g.season AND w.team_id = w_team_id
JOIN seeds l ON l.season = g.season AND l.team_id = l_team_id
GROUP BY ALL
