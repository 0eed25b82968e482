"""tripline: turn large tables of raw GPS fixes into trajectories on Spark.

Subpackages:

- ``functions``: column expressions (box text grammar, containment, point conversions)
- ``sources``: readers and writers of fixes, staged data, trajectories and vendor CSV lines
- ``operators``: DataFrame-to-DataFrame steps (filters, sequencing, segments, areas, quality)
- ``plans``: whole jobs and reports built from the operators
- ``streaming``: the same work on arriving data, with checkpoints
"""

__version__ = "0.1.0"
