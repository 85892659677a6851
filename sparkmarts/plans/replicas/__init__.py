"""Contract events and their per-host replicas."""
