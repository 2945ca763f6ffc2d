"""Streaming jobs over landing folders: incremental refresh, latest status, validation, archive landing."""
