"""DataFrame-to-DataFrame building blocks; every job is a composition of these."""
