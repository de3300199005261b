"""Sources and sinks: Parquet tables, file drops (CSV and Excel), JDBC, stages."""
