"""Shared corpus utilities: batching, word handling, packed shuffles and persisted intermediates."""
