"""claimtide: incremental, quality-checked loading of healthcare claims on Spark.

Packages: ``functions`` (column helpers and rule sets), ``operators``
(DataFrame building blocks), ``sources`` (tables, landed files, CSV),
``plans`` (jobs over an input folder), ``streaming`` (landing stream).
``claimtide.jobs.JOBS`` lists every job; ``python -m claimtide`` runs one.
"""

__version__ = "0.1.0"
