"""Sources and sinks: raw tables, topic messages, the event lake, CSV, JDBC and change logs."""
