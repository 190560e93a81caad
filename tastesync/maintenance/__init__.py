"""Jobs that repair, compact and purge the tables. Each is safe to rerun after a failure."""
