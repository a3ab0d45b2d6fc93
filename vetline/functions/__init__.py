"""Column-level building blocks: text parsers and verdict arithmetic."""
