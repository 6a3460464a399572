"""Storage-agnostic transformations of results, sites and export lines."""
