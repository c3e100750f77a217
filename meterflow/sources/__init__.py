"""Sources and sinks: Parquet tables, the register's JSON files, JDBC and HTTP."""
