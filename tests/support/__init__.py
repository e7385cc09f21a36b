"""Synthetic test data and naive reference implementations of the computations under test."""
