"""Column-level building blocks: JSON field checks and display metrics."""
