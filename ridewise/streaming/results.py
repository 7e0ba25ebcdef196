"""Result tables of streaming jobs in Spark's catalog.

A query keeps the current row of every key in its state store, which its checkpoint saves
after each micro-batch.  A ``LiveTable`` is a view of those rows: it is current after every
batch, a batch that is run again cannot count twice, and nothing is written besides the
checkpoint.  Results that never change once written are appended to plain tables instead.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

#: Namespace of the live jobs' result tables.
NAMESPACE = "live"


def append_result_table(rows: DataFrame, name: str) -> None:
    """Append ``rows`` to the table ``namespace.table``, creating both if absent."""
    _create_namespace(rows.sparkSession, name)
    rows.write.mode("append").saveAsTable(name)


def _create_namespace(spark: SparkSession, name: str) -> None:
    if "." in name:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {name.rpartition('.')[0]}")


@dataclass(frozen=True)
class LiveTable:
    """The current result of a streaming aggregation, by name.

    ``query`` is SQL over ``{state}``, whose columns ``key`` and ``value`` hold the
    aggregation's keys and the buffers of its aggregates.
    """

    name: str
    checkpoint: str
    query: str

    def latest(self, spark: SparkSession) -> DataFrame:
        """The result after the last micro-batch; creates namespace and table if absent.

        The name stands for the checkpoint that was read last.
        """
        _create_namespace(spark, self.name)
        state = f"{self.name}_state_{hashlib.sha1(self.checkpoint.encode()).hexdigest()[:12]}"
        path = self.checkpoint.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"CREATE TABLE IF NOT EXISTS {state} USING statestore OPTIONS (path '{path}')")
        spark.sql(f"CREATE OR REPLACE VIEW {self.name} AS {self.query.format(state=state)}")
        return spark.table(self.name)
