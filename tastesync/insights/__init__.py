"""User and item analytics derived from interaction logs and vector collections."""
