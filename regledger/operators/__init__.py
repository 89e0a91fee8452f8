"""DataFrame operators of the register pipeline."""
