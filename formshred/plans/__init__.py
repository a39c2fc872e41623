"""Query plans: each function takes (spark, base folder) and returns a DataFrame."""
