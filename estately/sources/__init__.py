"""Sources and sinks: Parquet and CSV tables on any Hadoop-compatible URI."""
