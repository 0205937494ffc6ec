"""Column expressions shared by the jobs (names, keys, lap times, text repair)."""
