"""Sources and sinks: CSV exports, raw lines, report documents and JSON output."""
