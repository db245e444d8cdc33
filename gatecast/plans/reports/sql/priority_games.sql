-- uses: priority_lists
SELECT * EXCLUDE (scope) FROM priority_lists WHERE scope = 'all'
