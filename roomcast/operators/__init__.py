"""DataFrame-to-DataFrame operators: panel, features, profiling and scoring."""
