"""Domain-agnostic, skew-resistant DataFrame operators. None requires all rows of a key to fit in one task."""
