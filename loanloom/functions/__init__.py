"""Scalar functions: row-level expressions that run inside the JVM."""
