"""Fixtures shared by every test module (defined in support.py)."""

from support import medium_dir, odd_dir, small_dir, spark

__all__ = ["medium_dir", "odd_dir", "small_dir", "spark"]
