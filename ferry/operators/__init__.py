"""DataFrame-to-DataFrame building blocks of replication and its analysis."""
