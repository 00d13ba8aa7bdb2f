SELECT * FROM observations
