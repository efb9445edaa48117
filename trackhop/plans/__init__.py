"""Query-level jobs: each takes the folder of tables and returns a DataFrame."""
