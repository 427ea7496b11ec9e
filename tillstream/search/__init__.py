"""Search, rebuild and repair the transaction document index."""
