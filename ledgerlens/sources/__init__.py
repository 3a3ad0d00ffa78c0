"""Declared schemas and readers for warehouse tables and source corpora."""
