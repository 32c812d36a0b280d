-- uses: game_lines
SELECT file_id, folder, stage, status, count(line) - count(reason) AS n_loaded, count(reason) AS n_rejected
FROM game_files LEFT JOIN game_lines USING (file_id, stage)
GROUP BY ALL
