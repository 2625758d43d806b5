"""Sources and sinks: input tables, CSV, raw download directories and upsert tables."""
