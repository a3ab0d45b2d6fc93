"""Structured Streaming forms of the checks, daily volume, quarantine and curation."""
