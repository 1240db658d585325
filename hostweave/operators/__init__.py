"""DataFrame transformations for cleaning, profiling, graph building and metrics."""
