"""Size reduction plans: derive one decision per column and apply them all in a single pass."""
