"""Helper functions that operate on individual values or images."""
