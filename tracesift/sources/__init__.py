"""Sources and sinks: input tables, streams, archives, the signature store, ledger and outbox."""
