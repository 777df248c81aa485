"""DataFrame transformations for type conversion, checksums, comparison and profiling."""
