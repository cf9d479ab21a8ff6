"""Column-level building blocks: time parsing, JSON decoding, ranking."""
