"""Table-level jobs: each reads the tables it needs under a base folder and
returns the DataFrame that answers one question."""
