"""Column-level building blocks: text, keys and score arrays."""
