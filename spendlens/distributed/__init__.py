"""Domain-agnostic distributed primitives that handle data skew."""
