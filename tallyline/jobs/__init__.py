"""File-based batch jobs. Each is safe to rerun, even after an interruption, and raises on failure."""
