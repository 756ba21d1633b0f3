"""Column-level helpers: predicates, flags, exact rounding, time parts, hashing, tokens."""
