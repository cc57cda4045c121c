"""The library tests' Spark session."""

from support import medium_dir, small_dir, spark

__all__ = ["medium_dir", "small_dir", "spark"]
