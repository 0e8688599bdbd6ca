"""martforge: warehouse ELT on Spark.

Loads raw retail tables, stages and cleans them, builds customer, order, sales
and revenue marts, maintains facts incrementally as late rows arrive, keeps
type 2 history of changing customers, enforces data-quality checks, freshness
limits and schema contracts, and reconciles new tables against legacy ones.

Every model is a plain DataFrame function; jobs that write take their paths as
arguments or from the session's ``spark.checkpoint.dir``.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
