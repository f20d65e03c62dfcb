"""Column-level helpers: number and byte text, timestamps, JSON, numeric recovery."""
