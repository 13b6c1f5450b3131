"""Fixtures for all tests in this folder."""

from tests.fixtures import odd, scratch_dir, sf001, sf0001, spark

__all__ = ["odd", "scratch_dir", "sf001", "sf0001", "spark"]
