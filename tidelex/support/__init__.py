"""Session setup, shared storage and DataFrame utilities used across the package."""
