"""Sources: telemetry tables with declared schemas, delimited files, multi-source unions."""
