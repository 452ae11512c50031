"""The newsroom warehouse composed from the generic operators."""
