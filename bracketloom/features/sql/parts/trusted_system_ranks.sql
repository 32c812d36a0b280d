-- uses: numbered_ranks
SELECT * FROM numbered_ranks WHERE system_name IN ('POM', 'RPI', 'AP', 'NET', 'KPK', 'MAS', 'SAG', 'USA', 'MOR')
