SELECT DISTINCT season, conf_abbrev, unnest([w_team_id, l_team_id]) AS team_id,
    if(conf_abbrev IN ('big_twelve', 'pac_ten', 'big_ten', 'pac_twelve', 'big_east', 'acc', 'sec'), 1, 0)::DOUBLE
        AS major_conf
FROM conf_games
