"""DataFrame operators: flattening, quality checks and summaries."""
