"""Continuous jobs: box filtering, feed ingestion, trips and area counts.

:mod:`tripline.streaming.store` keeps a trajectory table current under
batches of arriving fixes; :mod:`tripline.streaming.jobs` wires it and the
row-level steps into Structured Streaming queries.
"""

from tripline.streaming.store import TrajectoryStore

__all__ = ["TrajectoryStore"]
