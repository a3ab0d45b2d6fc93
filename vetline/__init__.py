"""vetline: data-quality checks, curation and quality history as Spark DataFrame jobs.

Rules are declared once (``vetline.operators.rules``) and evaluated as Catalyst
expressions; curation keeps the first valid copy of each key; volume anomalies are
scored per calendar day; every run is logged to append-only history tables that the
report queries in ``vetline.operators.history`` read.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
