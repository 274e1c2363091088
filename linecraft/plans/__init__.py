"""Named jobs: each reads a data folder and returns (or writes) one table."""
