"""Sinks: the replica store, message-log records and HTTP delivery."""
