"""Output sinks: tables, CSV exports, the outbox and transports for the metrics receiver."""
