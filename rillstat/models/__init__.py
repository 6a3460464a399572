"""Statistical and machine learning models for concentrations and sites."""
