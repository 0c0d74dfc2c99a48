"""Jobs that modify or publish a store's tables. Each is safe to interrupt and rerun."""
