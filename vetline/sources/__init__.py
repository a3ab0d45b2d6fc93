"""Sources and sinks: raw tables with their input order, CSV landing, quality store."""
