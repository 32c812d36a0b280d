"""Test archive covering the edge cases that the schemas allow. All names, results and corrupt files are synthetic.

It includes nulls in nullable columns, duplicate rows and keys, teams playing themselves, zero and
negative numbers, out-of-season days, 64-bit ids, and text with whitespace, quotes and line breaks.
Keys are skewed: one team, one coach and one ranking system each account for about a third of the rows.
"""

from __future__ import annotations

from datetime import datetime
from random import Random

from bracketloom.sources.schemas import BOX_SCORE_STATS

BOM = b"\xef\xbb\xbf"
GAME_HEADER = b"Season,DayNum,WTeamID,WScore,LTeamID,LScore,WLoc,NumOT"
RANK_HEADER = b"Season,RankingDayNum,SystemName,TeamID,OrdinalRank"

TEAMS = [7] * 5 + [-3, 0, 9, 10, 11, 95, 100, 1042, 2**53 + 1, 2**63 - 1]
SEASONS = [1984, 1985, 2002, 2003, 2016, 2019, 2020, 2020, 2021, 2021, 2022, 2022, 2102]
TIMESTAMPS = [
    datetime(2019, 1, 1),
    datetime(2021, 6, 30, 23, 59, 59),
    datetime(2021, 7, 1),
    datetime(2022, 1, 1),
]
COACH_NAMES = ["vacant"] * 5 + [
    None,
    "",
    "ada_x",
    "Ada_X",
    "ada_x ",
    " ada_x",
    "zénö_q",
    'a "b", c',
    "a\r\nb",
    "a\nb",
    "\\",
]
CONFERENCES = [None, "", "acc", "ACC", "acc ", "sec", "big_ten", "lakes", "lakes\t"]
BRACKET_CODES = [
    None,
    "",
    "W",
    "W01",
    "W02",
    "X16a",
    "Y7",
    "Y7a",
    " W03",
    "w04",
    "Z00",
    "Z99",
    "W-1",
    "W1 ",
    "W1\n",
    "Wx1",
]
SYSTEMS = ["MOR"] * 5 + [
    "POM",
    "POM",
    "AP",
    "SAG",
    "BPI",
    "LRMC",
    "mor",
    "MOR ",
    "",
    "Ünï",
    "𝐙",
]

GAME_LINES = [
    b"2023,1,7,70,9,60,H,0",
    b"2023,1,7,70,9,60,H,0",
    b"2023,1,7,70,9,,H,1",
    b'"2023","2","7","","9","","a,""b""",""',
    b"2024,-3,9223372036854775807,007,-9223372036854775808,-0,,2147483647",
    b"2023,4,9223372036854775808,1,9,1,H,0",
    b"2023,4,7,2147483648,9,1,H,0",
    b"2023,5,7,7O,9,1,H,0",
    b"2023,5,7,12.5,9,1,H,0",
    b"2023,5,7,+5,9,1,H,0",
    b"2023,5,7, 5,9,1,H,0",
    "2023,5,7,\N{ARABIC-INDIC DIGIT THREE},9,1,H,0".encode(),
    b"2023,,7,n/a,9,1,H,0",
    b"2023,6,7,70,9,60,H",
    b"2023,6,7,70,9,60,H,0,",
    b'2023,6,7,70,9,60,"H,0',
    b"2023,6,7,70,9,60,H,0\r\r",
    b" ",
    b"# checked",
    GAME_HEADER,
]
RANK_LINES = [
    b"2023,1,MOR,7,1",
    b'2023,1,"M,""R"" ",7,',
    b"2023,1,,7,1",
    b"2023,1,AP,7,x",
    b"2023,1, ,7,2",
]
SPELLING_LINES = [
    b"7,vacant",
    b"7,vacant",
    b"8, VACANT ",
    b"9,z\xe9n\xf6",
    b"9,  ",
    b"9,",
    b"x,ada",
    b"3,far",
    b"4,a",
]
MIXED_TYPE_LINES = [
    b"flag,whole,huge,real,,text,FLAG,nothing",
    b'true,+7,1,"1.",1,1,TRUE,NA',
    b"False,-0,9223372036854775808,.5e-3,1e,true,1,null",
    b'"n/a",009,NaN,1E999,2, 1',
    b"x,x,x,x,x,x,x,x,x",
    b'""',
]


def make_edge_case_files() -> list[dict]:
    games_file = "regular_games.csv"
    rankings_file = "rankings.csv"
    spellings_file = "team_spellings.csv"
    files = [
        (
            "a",
            1,
            games_file,
            b"\n".join(
                [
                    GAME_HEADER,
                    *GAME_LINES[2:],
                    b"2022,9,1,5,2,4,N,0",
                    b"2023,8,1,5,2,4,N,",
                ]
            ),
        ),
        (
            "a",
            2,
            games_file,
            BOM + b"\r\n\r\n".join([b"", GAME_HEADER, *GAME_LINES, b""]),
        ),
        (
            "a",
            2,
            games_file,
            b'NumOT,"LScore",LTeamID,WScore,WTeamID,DayNum,Season,Season\n,,2,,1,8,2023,x\n0,1,3,2,4,9,5,',
        ),
        ("b c/..", 1, games_file, GAME_HEADER),
        (
            "b c/..",
            2,
            games_file,
            GAME_HEADER + b"\n2023,1,7,70,9,60,H,0\n# v\xe9rifi\xe9\n",
        ),
        ("", 1, games_file, None),
        ("", 2, games_file, b""),
        ("_é=%2F", 2, games_file, BOM + b"\r\n\n"),
        ("_é=%2F", 3, games_file, GAME_HEADER.lower() + b"\n2023,1,7,70,9,60,H,0"),
        ("007", 2, "Regular_Games.csv", GAME_HEADER + b"\n2023,1,7,70,9,60,H,0"),
        ("a", 2, rankings_file, b"\n".join([RANK_HEADER, *RANK_LINES])),
        (
            "b",
            2,
            rankings_file,
            b"Season,SystemName,TeamID,OrdinalRank,Remark,Remark\n2023,MOR,7,1,,",
        ),
        ("a", 1, rankings_file, RANK_HEADER + b"\n2023,1,MOR,7,1"),
        (
            "a",
            2,
            "teams.csv",
            'TeamID,TeamName,"x,y"\n7," Élan, ""the"" A",\n8,,\n,Nobody,\n'.encode(),
        ),
        ("b", 2, "teams.csv", b"LeagueID,TeamID,TeamName\n4,7,A\n,8,B\nx,9,C\n"),
        (
            "a",
            2,
            "team_coaches.csv",
            b"CoachName,Season,TeamID\nada_x ,2023,7\n,2023,9\nbo_y,,9",
        ),
        ("b", 2, "team_coaches.csv", b"Season, TeamID,CoachName\n"),
        (
            "a",
            2,
            "bracket_entries.csv",
            b"Season,BracketCode,TeamID,LeagueID\n2023,W01,7,1\n2023,,9,1\n2023,W02,9,",
        ),
        ("long " * 90, 1, "é" * 300 + ".csv", b"x\n"),
        ("a", 1, "abc", b"x\n1\r"),
        ("a", 1, ".hidden*[1].csv", b"x,y\n1,2\n"),
        ("c", 1, "mixed.csv", b"\n".join(MIXED_TYPE_LINES)),
        (
            "a",
            1,
            spellings_file,
            b"\r\n".join([b"TeamID,TeamNameSpelling", *SPELLING_LINES]),
        ),
        (
            "b",
            2,
            spellings_file,
            BOM
            + "TeamNameSpelling,TeamID\nvacant,7\nZÉNÖ😀Q,9\n\ufffd\ufffd€€€,9".encode(),
        ),
        ("c", 1, spellings_file, b"Spelling,TeamID\nvacant,1"),
        ("c", 1, "teams.csv", b"TeamName,TeamID\n\x81\x9d\x80\x80\x80,5\nvacan,100\n"),
    ]
    columns = ("file_id", "folder", "stage", "file_name", "content")
    return [
        dict(zip(columns, (file_id, *file)))
        for file_id, file in enumerate(files, start=-1)
    ]


def make_edge_case_tables(seed: int = 11) -> dict[str, list[dict]]:
    rng = Random(seed)
    choice = rng.choice

    def make_rows(count: int, make_row) -> list[dict]:
        rows = [make_row() for _ in range(count)]
        rows += [dict(choice(rows)) for _ in range(count // 8)]
        rng.shuffle(rows)
        row_ids = rng.sample(range(-(2**40), 2**62), len(rows))
        return [
            {**row, "row_id": row_id, "received_at": choice(TIMESTAMPS)}
            for row, row_id in zip(rows, row_ids)
        ]

    def make_score() -> int | None:
        return choice([None, 0, -40, *rng.sample(range(50, 90), 12)])

    def make_team(team_id: int) -> dict:
        seasons = {
            "first_season": choice([None, 2003]),
            "last_season": choice([None, 2021]),
        }
        return {"team_id": team_id, "team_name": choice(COACH_NAMES), **seasons}

    def make_game(days: list[int]) -> dict:
        return {
            "season": choice(SEASONS),
            "league_id": choice([1, 1, 2**40]),
            "day_num": choice(days),
            "w_team_id": choice(TEAMS),
            "l_team_id": choice(TEAMS),
            "w_score": make_score(),
            "l_score": make_score(),
            "w_loc": choice([None, "", "H", " A"]),
            "num_ot": choice([None, 0, 0, 1, -1]),
        }

    def make_box_score() -> dict:
        stats = {
            f"{side}_{stat}": choice([None, 0, 0, -2, 3, 8, 20])
            for side in "wl"
            for stat in BOX_SCORE_STATS
        }
        game = choice(
            [
                make_game(season_days),
                choice(regular_games),
                {**choice(regular_games), "l_score": make_score()},
            ]
        )
        return {**game, **stats, "season": max(game["season"], 2003)}

    def make_team_coach() -> dict:
        return {
            "season": choice(SEASONS),
            "team_id": choice(TEAMS),
            "coach_name": choice(COACH_NAMES),
        }

    def make_bracket_entry() -> dict:
        team_id = choice([*TEAMS, 5])
        return {
            "season": choice(SEASONS),
            "league_id": choice([1, 2]),
            "bracket_code": choice(BRACKET_CODES),
            "team_id": team_id,
        }

    def make_ranking() -> dict:
        return {
            "season": choice(SEASONS[2:]),
            "ranking_day_num": choice(
                [-8, -1, *range(0, 133, 9), 42, 102, 133, 133, 140]
            ),
            "system_name": choice(SYSTEMS),
            "team_id": choice(TEAMS),
            "ordinal_rank": choice([None, 0, 0, -1, 1, 2, 3, 4, 8, 16, 40]),
        }

    season_days = [-65, -1, 0, 1, 63, 64, 65, 127, 128, 132, 2**31 - 1]
    regular_games = make_rows(500, lambda: make_game(season_days))
    box_scores = make_rows(250, make_box_score)
    regular_games.append(
        {
            **regular_games[0],
            "row_id": 2**62,
            "season": 1970,
            "w_score": 2**31 - 1,
            "l_score": -9,
        }
    )
    regular_games.append(
        {**regular_games[-1], "row_id": 2**62 + 1, "w_score": -(2**31), "l_score": 9}
    )
    return {
        "teams": [make_team(team_id) for team_id in sorted(set(TEAMS) - {10})],
        "regular_games": regular_games,
        "box_scores": box_scores,
        "tourney_games": make_rows(160, lambda: make_game([134, 135, 140])),
        "conf_games": make_rows(
            90, lambda: {**make_game([130, 131]), "conf_abbrev": choice(CONFERENCES)}
        ),
        "bracket_entries": make_rows(130, make_bracket_entry),
        "bracket_slots": [],
        "team_coaches": make_rows(110, make_team_coach),
        "rankings": make_rows(5000, make_ranking),
        "source_files": make_edge_case_files(),
    }
