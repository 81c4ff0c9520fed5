"""Column expressions for titles, track lists, weights and vectors."""
