"""Sources and sinks: exported tables, streams, scratch tables and the store."""
