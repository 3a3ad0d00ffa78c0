"""Structured Streaming loaders with restartable checkpoints."""
