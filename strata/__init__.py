"""strata: layered (bronze, silver, gold) data pipelines on plain Apache Spark.

Every operator is a DataFrame function. Layer jobs compose them, write tables, and
reconcile what they read against what they wrote.
"""

from strata.context import RunContext, work_dir

__all__ = ["RunContext", "work_dir"]
