"""Sources and sinks: Parquet tables, delivered CSV lines, CSV reports and views."""
