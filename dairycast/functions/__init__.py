"""Column-level building blocks: missing tokens, parsers, calendar parts, metrics."""
