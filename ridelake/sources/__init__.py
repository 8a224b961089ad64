"""Sources and sinks: input tables, landed CSV files and the stored day-partitioned layers."""
