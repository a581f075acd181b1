"""Sources and sinks: topic streams, the Parquet lake, fact tables and
JDBC warehouse tables."""
