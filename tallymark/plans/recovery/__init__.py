"""Recovery drills that simulate restarts and failures on a stored log and report each run's reads."""
