-- uses: game_lines
SELECT file_id, stage, reason, line AS raw_line FROM game_lines WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, stage, status, NULL FROM game_files WHERE status <> 'loaded'
