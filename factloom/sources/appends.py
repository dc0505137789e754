"""Appending deliveries by column name to a stored table with declared types and defaults."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .checks import TableCheckError
from .deliveries import parsed
from .tables import table_exists


@dataclass
class DeclaredTable:
    """A stored table. Its types and defaults are declared once, in ``columns``: name to SQL type, with DEFAULT and a value if it has one."""

    name: str
    path: str
    columns: dict[str, str]
    key: str

    def create(self, spark: SparkSession) -> None:
        """Declare the table in the session's catalog; rows that are stored already stay."""
        columns = ", ".join(f"`{column}` {kind}" for column, kind in self.columns.items())
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}) USING parquet LOCATION '{self.path}'")

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


def append_delivery(spark: SparkSession, table: DeclaredTable, delivery: DataFrame) -> None:
    """Add the rows of ``delivery`` whose key the table doesn't have yet.

    Columns are matched by name, in any order; a column that the delivery lacks
    gets its default, and nulls stay null. Text is read as the declared type.
    A delivery with an unknown column, without the key, or with a value that
    doesn't fit is refused as a whole (TableCheckError), and the table stays as it is.
    Copies within a delivery count once, so a repeated delivery adds nothing.
    """
    table.create(spark)
    types = {f.name: f.dataType for f in table.read(spark).schema}
    unknown = [c for c in delivery.columns if c not in types]
    if unknown or table.key not in delivery.columns:
        raise TableCheckError(f"{table.name}: the delivery has unknown columns {unknown} or lacks {table.key}")
    as_text = [f.name for f in delivery.schema if isinstance(f.dataType, T.StringType) and not isinstance(types[f.name], T.StringType)]
    if as_text:
        misfits = [F.count_if(F.col(c).isNotNull() & parsed(c, types[c]).isNull()).alias(c) for c in as_text]
        bad = {c: n for c, n in delivery.select(*misfits).first().asDict().items() if n}
        if bad:
            raise TableCheckError(f"{table.name}: values that don't fit their column's type, by column: {bad}")
    rows = delivery.withColumns({c: parsed(c, types[c]) for c in as_text}).where(F.col(table.key).isNotNull()).dropDuplicates([table.key])
    if table_exists(spark, table.path):
        rows = rows.join(table.read(spark).select(table.key), table.key, "left_anti")
    try:
        spark.sql(f"INSERT INTO {table.name} BY NAME SELECT * FROM {{rows}}", rows=rows)
    except PySparkException as error:
        raise TableCheckError(f"{table.name}: the delivery doesn't fit: {error}") from error
