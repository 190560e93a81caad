"""Sync jobs that publish vectors to user collections, the ledger and the serving table."""
