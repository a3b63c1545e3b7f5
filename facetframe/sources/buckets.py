"""Bucketed, sorted storage for sharded tables, so that joins on the bucket key avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each snapshot that is read is registered as an external table
with the snapshot's directories as partitions. The commit files remain the source of truth: catalog entries may be
dropped at any time, and with the default catalog they last only for the session.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from facetframe.collection import quoted


@dataclass(frozen=True)
class BucketSpec:
    """Splits each shard into ``count`` bucket files by the hash of ``key``. One task reads a bucket across shards."""

    key: str
    count: int
    shard_field: str

    def write(self, df: DataFrame, path: str) -> None:
        table = f"facetframe_write_{uuid4().hex}"
        writer = df.repartition(self.count, quoted(self.key)).write.partitionBy(
            self.shard_field
        )
        writer.bucketBy(self.count, self.key).sortBy(self.key).saveAsTable(
            table, "parquet", path=path
        )
        # The table is external, so dropping it removes the catalog entry but keeps the data files.
        df.sparkSession.sql(f"DROP TABLE {table}")

    def read(
        self,
        spark: SparkSession,
        schema: StructType,
        path: str,
        partition_dirs: Sequence[str],
    ) -> DataFrame:
        """Read ``partition_dirs`` of the table at ``path``, each of the form ``data/_write=<id>/<shard>=<name>``."""
        signature = repr((self, schema.json(), path, sorted(partition_dirs)))
        table, key, shard = (
            f"facetframe_{hashlib.sha256(signature.encode()).hexdigest()[:32]}",
            *self._identifiers(),
        )
        partition_specs = []
        for directory in partition_dirs:
            write_id, shard_value = (
                _quote_sql_string(unquote(part.partition("=")[2]))
                for part in directory.split("/")[1:]
            )
            partition_specs.append(
                f"PARTITION (_write = {write_id}, {shard} = {shard_value})"
            )
        spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()}, _write STRING) USING parquet
            PARTITIONED BY (_write, {shard}) CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.count} BUCKETS
            LOCATION {_quote_sql_string(f"{path}/data")}
            """)
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {' '.join(partition_specs)}")
        return spark.table(table)

    def _identifiers(self) -> list[str]:
        return [
            "`" + name.replace("`", "``") + "`" for name in (self.key, self.shard_field)
        ]


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
