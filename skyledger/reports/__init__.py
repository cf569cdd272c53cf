"""Business reports on the source tables and on their history."""
