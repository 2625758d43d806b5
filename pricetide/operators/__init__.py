"""DataFrame operators for panel data. They take key columns as arguments and are not tied to any specific table."""
