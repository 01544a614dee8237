"""Sources and sinks: landing folders, raw tables and published marts."""
