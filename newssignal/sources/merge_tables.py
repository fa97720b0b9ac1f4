"""Stored tables that take in batches: each commit is atomic, and its cost follows the batch.

A table is a list of parts, Parquet folders that are never changed. A batch adds a part with
its changed rows, and readers combine the rows of all parts that share a key, say by keeping
the better copy or by adding sums. A manifest lists the parts of all tables of a store. A
commit writes the next manifest under its number by one rename, so a reader sees the tables
before or after it, and a run that stops at any point loses nothing and may be repeated.

Parts are dealt into hash buckets of the key by their size. To compare a batch with what is
stored, only buckets that the batch's keys fall into are read. A part that isn't much smaller
than the one before it is merged with it, so a table has few parts and a row is rewritten about
as often as the table doubles. Replaced parts stay on disk for readers of older versions.

There may be one writer at a time; of two that commit the same version, the second fails.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newssignal.sources import storage

ROWS_PER_BUCKET = 1_000_000


@dataclass(frozen=True)
class Table:
    """A table's columns, the key that places its rows, and how to combine rows of several parts.

    ``combine`` must not depend on the order or grouping in which parts are combined.
    """

    schema: T.StructType
    key: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Part:
    folder: str
    rows: int
    buckets: int


class MergeStore:
    """The tables of one store under ``root``."""

    def __init__(self, spark: SparkSession, root: str, tables: Mapping[str, Table], rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.tables, self.rows_per_bucket = spark, root.rstrip("/"), tables, rows_per_bucket

    def _manifest(self) -> tuple[int, dict[str, list[Part]]]:
        versions = [int(name.removesuffix(".json")) for name in storage.names(self.spark, f"{self.root}/versions") if name.endswith(".json")]
        if not versions:
            return 0, {name: [] for name in self.tables}
        listed = json.loads(storage.read_text(self.spark, f"{self.root}/versions/{max(versions)}.json"))
        return max(versions), {name: [Part(**p) for p in listed.get(name, [])] for name in self.tables}

    def _hash(self, name: str, buckets: int) -> Column:
        # nulls would leave the hash as it was, so that (null, "a") and ("a", null) met
        keys = [F.struct(F.col(c).isNull(), F.col(c)) for c in self.tables[name].key]
        return F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int")

    def _part(self, name: str, part: Part, buckets: Sequence[int] | None = None) -> DataFrame:
        schema = T.StructType([*self.tables[name].schema.fields, T.StructField("bucket", T.IntegerType())])
        rows = self.spark.read.schema(schema).parquet(f"{self.root}/{part.folder}")
        if buckets is not None and part.buckets > 1:
            rows = rows.where(F.col("bucket").isin(sorted({b % part.buckets for b in buckets})))
        return rows.drop("bucket")

    def _combined(self, name: str, parts: Sequence[Part], buckets: Sequence[int] | None = None) -> DataFrame:
        rows = self.spark.createDataFrame([], self.tables[name].schema)
        for i, part in enumerate(parts):
            read = self._part(name, part, buckets)
            rows = read if i == 0 else rows.unionByName(read)
        return self.tables[name].combine(rows) if len(parts) > 1 else rows

    def read(self, name: str) -> DataFrame:
        """The table as of the last commit."""
        return self._combined(name, self._manifest()[1][name])

    def near(self, name: str, rows: DataFrame) -> DataFrame:
        """The table's rows in all buckets that the keys of ``rows`` fall into."""
        parts = self._manifest()[1][name]
        most = max((p.buckets for p in parts), default=1)
        if most == 1:
            return self._combined(name, parts)
        # as many numbers as buckets at most
        touched = [r[0] for r in rows.select(self._hash(name, most)).distinct().collect()]
        return self._combined(name, parts, touched)

    def improved(self, name: str, rows: DataFrame, order: Sequence[str], largest: bool = False) -> DataFrame:
        """The rows that are new to the table, or come before the stored row of their key in ``order``.

        ``rows`` hold each key once. ``replaced`` has the order columns of the row they
        replace, or is null. With ``largest``, later rows win instead.
        """
        key = self.tables[name].key
        known = self.near(name, rows).select(
            *[F.col(c).alias(f"_known_{c}") for c in key], F.struct(*order).alias("replaced")
        )
        same = F.lit(True)
        for c in key:
            same = same & F.col(c).eqNullSafe(F.col(f"_known_{c}"))
        joined = rows.join(known, same, "left")
        mine = F.struct(*order)
        wins = mine > F.col("replaced") if largest else mine < F.col("replaced")
        return joined.where(F.col("replaced").isNull() | wins).select(*rows.columns, "replaced")

    def _write(self, name: str, rows: DataFrame, count: int) -> Part:
        # powers of two, so that the bucket in one part tells that in any other
        buckets = 1 << max(0, -(-count // self.rows_per_bucket) - 1).bit_length()
        folder = f"data/{name}-{uuid.uuid4().hex}"
        dealt = rows.select(*self.tables[name].schema.names, self._hash(name, buckets).alias("bucket"))
        dealt.repartition("bucket").write.partitionBy("bucket").parquet(f"{self.root}/{folder}")
        return Part(folder, count, buckets)

    def commit(self, changes: Mapping[str, DataFrame]) -> dict[str, int]:
        """Add the changed rows of each table, all or none of them; returns their numbers.

        ``changes`` are counted and then written, so they should be stored or cheap. Without a
        changed row there is no new version.
        """
        version, tables = self._manifest()
        counts = {name: rows.count() for name, rows in changes.items()}
        for name, count in counts.items():
            if not count:
                continue
            kept, size = list(tables[name]), count
            while kept and kept[-1].rows < 2 * size:
                size += kept.pop().rows
            merged = tables[name][len(kept):]
            rows = changes[name].select(*self.tables[name].schema.names)
            if merged:
                rows = self.tables[name].combine(self._combined(name, merged).unionByName(rows))
            tables[name] = [*kept, self._write(name, rows, size)]
        if any(counts.values()):
            listed = {name: [vars(p) for p in parts] for name, parts in tables.items()}
            storage.write_new_text(self.spark, f"{self.root}/versions/{version + 1}.json", json.dumps(listed))
        return counts
