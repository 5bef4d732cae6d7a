"""DataFrame-level operators shared by the cleaners, checks and queries."""
