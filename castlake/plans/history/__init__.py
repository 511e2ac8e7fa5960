"""Track changes between snapshots."""
