"""File-streaming versions of the batch jobs, with exactly-once processing across restarts."""
