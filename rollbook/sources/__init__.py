"""Sources and sinks: input tables, downloads, ZIP archives, stores and reports."""
