"""End-to-end batch jobs. Each takes input and output locations and is idempotent."""
