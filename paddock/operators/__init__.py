"""Reusable DataFrame operators: dense numbering, null-safe lookups, ranking,
checkpointing and versioned publishing."""
