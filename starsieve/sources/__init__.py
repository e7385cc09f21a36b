"""Utilities for reading tables, CSV files and image folders, and for publishing results."""
