"""Batch jobs for loan data, composed from the generic operators and feature synthesis."""
