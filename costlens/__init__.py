"""costlens: attribute a CI cloud bill to CI projects, pipelines and jobs with Spark.

The package is organised by the shape of the work:

* ``sources``    typed readers for the raw tables (billing lines, audit and flow logs, ...)
* ``functions``  column expressions shared by the operators (money, text, time)
* ``operators``  DataFrame -> DataFrame steps: classify, resolve, allocate, report, reconcile
* ``plans``      whole jobs wired from the operators: attribution, incremental runs, publication
* ``streaming``  Structured Streaming ingestion and continuously maintained aggregates
"""

from costlens.config import AttributionConfig

__all__ = ["AttributionConfig"]
