"""Fact, cumulative and graph data models as PySpark jobs.

``functions`` contains column expressions, ``operators`` generic DataFrame transformations, ``sources``
the input and output tables, ``plans`` the batch jobs and ``streaming`` the streaming jobs.
"""

from factloom.periods import Period
from factloom.session import build_session

__all__ = ["Period", "build_session"]
