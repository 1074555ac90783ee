"""Sources and sinks: declared feed schemas, landed-feed reads, JSON payloads, stored tables."""
