"""Feature synthesis: define related tables, enumerate their features, and compute the feature matrix."""
