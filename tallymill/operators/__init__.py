"""DataFrame transformations, organized into one module per domain."""
