"""Read-only sync planning: finds pending records and computes what a run would publish."""
