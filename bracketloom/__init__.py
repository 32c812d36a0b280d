"""Team features, matchup tables and win prediction models for basketball tournaments, built on Spark."""
