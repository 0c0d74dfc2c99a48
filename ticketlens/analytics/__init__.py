"""Read-only analytical queries over a tracker. Each takes tables and returns a DataFrame."""
