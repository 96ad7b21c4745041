"""Sources and sinks: logs, captures of encoded topics, output directories and stored tables."""
