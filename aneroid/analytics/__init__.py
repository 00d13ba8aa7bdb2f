"""Reports over the feed and the stored table. Each takes DataFrames and returns a DataFrame."""
