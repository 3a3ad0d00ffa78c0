"""Column helpers for the warehouse dialect."""
