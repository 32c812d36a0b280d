-- uses: season_totals
SELECT * FROM season_totals
