"""Named jobs: each takes a Spark session and the folder holding the raw
tables, and returns the job's result as a DataFrame. Jobs that write a table
return it as written. Reference SQL for a job, where its result can be stated
in SQL, sits beside it as a ``*_SQL`` constant over the raw tables."""

from . import activity, engagement, facts, graph, maps, reduced

__all__ = ["activity", "engagement", "facts", "graph", "maps", "reduced"]
