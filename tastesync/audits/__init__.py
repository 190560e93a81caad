"""Read-only audits of the sync's inputs, backlog and sinks."""
