"""Sources and sinks: logs, offset ledgers, input tables and tables maintained by jobs."""
