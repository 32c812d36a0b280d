"""Matchups: played and possible games, and feature comparisons between their two teams.

In every matchup, team ``h`` has the smaller id and team ``a`` the larger, regardless of where the
game is played, so the order of the teams does not leak the label.
"""
