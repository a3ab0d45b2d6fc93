"""DataFrame -> DataFrame operators: rules, checks, curation, anomalies and reports."""
