"""General-purpose building blocks for data with skewed keys."""
