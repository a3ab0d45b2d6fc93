"""Runs: raw validation, curation, curated validation and the full refresh."""
