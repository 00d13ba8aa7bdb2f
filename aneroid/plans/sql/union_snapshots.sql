SELECT * FROM observations UNION ALL BY NAME SELECT * FROM table_polls
