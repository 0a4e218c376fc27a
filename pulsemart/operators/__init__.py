"""Generic operators: temporal (SCD2, as-of joins), incremental loads, calendars, quality checks."""
