"""The warehouse's jobs and questions, each a function from tables to a DataFrame."""
