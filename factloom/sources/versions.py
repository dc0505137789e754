"""Publishing tables that were built elsewhere, so that readers keep the old ones until the new ones are complete.

A build writes its tables to a folder of its own. Its last step adds that folder
to a small list beside them; readers take the newest entry. A build that fails
never gets there. Old builds stay on disk until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from .tables import table_exists


def new_build(root: str) -> str:
    """A new folder below ``root`` for one build."""
    return f"{root.rstrip('/')}/build-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, root: str, build: str) -> None:
    """Make ``build`` the one that readers of ``root`` see."""
    entry = spark.range(1).select(F.current_timestamp().alias("published_at"), F.lit(build).alias("build"))
    entry.write.mode("append").parquet(f"{root.rstrip('/')}/published")


def published(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete build, or None."""
    path = f"{root.rstrip('/')}/published"
    if not table_exists(spark, path):
        return None
    return spark.read.parquet(path).agg(F.max_by("build", "published_at")).first()[0]
