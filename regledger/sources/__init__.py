"""Sources and sinks: XML dumps, CSV snapshots, tables, JDBC, the history store."""
