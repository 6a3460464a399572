"""Spark jobs that clean, load, validate and analyse nitrate and orthophosphate monitoring data."""

__version__ = "0.1.0"
