"""Tables: append, overwrite, merge, schema evolution and clustered rewrites.

Tables are external Parquet tables in Spark's session catalog. A table name may have
one to three parts (``catalog.schema.table``); the catalog and schema map to one catalog
database, optionally prefixed by a namespace so that independent runs in one session do
not meet. Appends add files to the current location. Overwrites and merges write a new
folder and then repoint the table with ``ALTER TABLE ... SET LOCATION``, so readers never
see a half-written table and a plan may read the table it replaces.
"""

from __future__ import annotations

import math
import re
import threading
import uuid
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.columns import q
from strata.operators.merge import ALL, inserted_rows, merge_frames

MODES = ("append", "overwrite", "merge")
#: Partition column of tables that ``upsert_parts`` keeps; ``read`` leaves it out.
PART = "part_"


def _ident_part(s: str) -> str:
    return re.sub(r"[^0-9A-Za-z_]", "_", s)


class Warehouse:
    """Maps logical table names to catalog tables stored under one root folder."""

    def __init__(self, spark: SparkSession, root: str, namespace: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.namespace = namespace
        self._appending: defaultdict[str, threading.Lock] = defaultdict(threading.Lock)

    @classmethod
    def scratch(cls, spark: SparkSession, name: str) -> "Warehouse":
        """A warehouse of its own for one job run: a new folder under the checkpoint root
        and a unique namespace, so runs in one session never share tables."""
        from strata.context import work_dir

        token = uuid.uuid4().hex[:8]
        return cls(spark, work_dir(spark, name), namespace=f"{_ident_part(name)}_{token}_")

    # --- naming --------------------------------------------------------------------------
    def _db_table(self, name: str) -> tuple[str, str]:
        parts = name.split(".")
        table = parts[-1]
        db = "__".join(parts[:-1]) or "default_db"
        return _ident_part(self.namespace + db), _ident_part(table)

    def ident(self, name: str) -> str:
        db, table = self._db_table(name)
        return f"`{db}`.`{table}`"

    def _ensure_db(self, name: str) -> None:
        db, _ = self._db_table(name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        db, table = self._db_table(name)
        path = f"{self.root}/{db}.db/_staging/{table}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    def _new_location(self, name: str) -> str:
        db, table = self._db_table(name)
        return f"{self.root}/{db}.db/{table}/v-{uuid.uuid4().hex[:12]}"

    # --- reading -------------------------------------------------------------------------
    def exists(self, name: str) -> bool:
        db, table = self._db_table(name)
        return self.spark.catalog.tableExists(f"`{db}`.`{table}`")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(self.ident(name)).drop(PART)

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.ident(name)}").collect()
        return next(r.data_type for r in rows if r.col_name == "Location")

    # --- writing -------------------------------------------------------------------------
    def _create(self, df: DataFrame, name: str) -> None:
        self._ensure_db(name)
        df.write.format("parquet").option("path", self._new_location(name)).saveAsTable(self.ident(name))

    def append(self, df: DataFrame, name: str, evolve: bool = True) -> None:
        """Appends, creating the table if needed. New columns widen the table (older rows
        read NULL in them); columns the batch lacks are written as NULL. Threads that append to
        the same table take turns."""
        with self._appending[self.ident(name)]:
            if not self.exists(name):
                self._create(df, name)
                return
            self._aligned(df, name, evolve).write.mode("append").parquet(self.location(name))
            self.spark.catalog.refreshTable(self.ident(name))

    def _aligned(self, df: DataFrame, name: str, evolve: bool = True) -> DataFrame:
        """``df`` with the columns of the table, which is widened by new ones."""
        table = self.read(name)
        have = {f.name: f.dataType for f in table.schema.fields}
        new = [f for f in df.schema.fields if f.name not in have]
        if new and not evolve:
            raise ValueError(f"{name}: batch has new columns {[f.name for f in new]}")
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in new)
            self.spark.sql(f"ALTER TABLE {self.ident(name)} ADD COLUMNS ({cols})")
            have.update({f.name: f.dataType for f in new})
        return df.select(*[
            (q(c).cast(t) if c in df.columns else F.lit(None).cast(t)).alias(c) for c, t in have.items()
        ])

    def _create_parted(self, df: DataFrame, name: str) -> None:
        self._ensure_db(name)
        (df.limit(0).withColumn(PART, F.lit("none")).write.format("parquet").partitionBy(PART)
         .option("path", self._new_location(name)).saveAsTable(self.ident(name)))

    def parts(self, name: str) -> set[str]:
        """The parts of a table stored in parts, from the catalog alone."""
        return {r[0].partition("=")[2] for r in self.spark.sql(f"SHOW PARTITIONS {self.ident(name)}").collect()}

    def read_parts(self, name: str, start: str) -> DataFrame:
        """The parts whose names begin with ``start``; no file of another part is opened."""
        return self.spark.table(self.ident(name)).filter(F.col(PART).startswith(start)).drop(PART)

    def append_part(self, df: DataFrame, name: str, part: str) -> None:
        """Appends a batch as a part of its own. It is written aside and then added to the table
        in one step, so readers see all of it or nothing, and a stopped write leaves no rows."""
        if not self.exists(name):
            self._create_parted(df, name)
        loc = self._new_location(name)
        self._aligned(df, name).write.parquet(loc)
        self.spark.sql(f"ALTER TABLE {self.ident(name)} ADD PARTITION ({PART} = '{part}') LOCATION '{loc}'")
        self.spark.catalog.refreshTable(self.ident(name))

    def drop_part(self, name: str, part: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.ident(name)} DROP IF EXISTS PARTITION ({PART} = '{part}')")
        self.spark.catalog.refreshTable(self.ident(name))

    def replace(self, df: DataFrame, name: str) -> None:
        """Writes ``df`` to a new folder, then points the table at it (creating it)."""
        if not self.exists(name):
            self._create(df, name)
            return
        loc = self._new_location(name)
        df.write.parquet(loc)
        same = [(f.name, f.dataType) for f in self.read(name).schema.fields] == [
            (f.name, f.dataType) for f in df.schema.fields]
        if same:
            self.spark.sql(f"ALTER TABLE {self.ident(name)} SET LOCATION '{loc}'")
            self.spark.catalog.refreshTable(self.ident(name))
        else:
            self.spark.sql(f"DROP TABLE {self.ident(name)}")
            self.spark.catalog.createTable(self.ident(name).replace("`", ""), path=loc, source="parquet")

    overwrite = replace

    def merge(
        self,
        source: DataFrame,
        name: str,
        condition: str,
        update: Mapping[str, str] | str | None = ALL,
        insert: Mapping[str, str] | str | None = ALL,
        update_condition: str | None = None,
        keys: Sequence[str] | None = None,
        create_missing: bool = True,
    ) -> None:
        """``MERGE INTO name USING source ON condition`` as a rewrite of the table, or as an
        append if it only inserts.

        An empty source changes nothing. A missing target is created from the source, without
        rows if the merge inserts none. The
        source is written once to a staging folder first, so the emptiness check, the
        cardinality check and the merge read the same rows and evaluate its plan once.
        """
        if not self.exists(name):
            if not create_missing:
                raise ValueError(f"merge target {name} does not exist")
            self._create(source if insert else source.limit(0), name)
            return
        source = self._stage(source, name)
        if source.isEmpty():
            return
        if insert and not update:  # existing rows stay as they are, and so do their files
            self.append(inserted_rows(self.read(name), source, condition, insert), name)
            return
        merged = merge_frames(self.read(name), source, condition, update, insert, update_condition, keys)
        self.replace(merged, name)

    def upsert_parts(self, source: DataFrame, name: str, keys: Sequence[str], part: Column) -> None:
        """Upserts ``source``, which holds each key once, into a table stored in parts, and
        rewrites only the parts that it touches.

        ``part`` follows from the keys, for example the day of a key's time. Each touched part
        is written anew and then repointed, so a stopped upsert can be repeated.
        """
        source = self._stage(source.withColumn(PART, F.coalesce(part.cast("string"), F.lit("none"))), name)
        touched = [r[0] for r in source.select(PART).distinct().collect()]  # one value per part
        if not touched:
            return
        if not self.exists(name):
            self._create_parted(source.drop(PART), name)
        table = self.spark.table(self.ident(name))
        same_key = " AND ".join(f"tgt.`{k}` <=> src.`{k}`" for k in (PART, *keys))
        kept = (table.filter(F.col(PART).isin(touched)).alias("tgt")
                .join(source.alias("src"), F.expr(same_key), "left_anti"))
        loc = self._new_location(name)
        kept.unionByName(source).hint("rebalance", PART).write.partitionBy(PART).parquet(loc)
        known = self.parts(name)
        place = lambda value: f"LOCATION '{loc}/{PART}={value}'"
        new = " ".join(f"PARTITION ({PART} = '{v}') {place(v)}" for v in touched if v not in known)
        if new:
            self.spark.sql(f"ALTER TABLE {self.ident(name)} ADD {new}")
        for value in known.intersection(touched):
            self.spark.sql(f"ALTER TABLE {self.ident(name)} PARTITION ({PART} = '{value}') SET {place(value)}")
        self.spark.catalog.refreshTable(self.ident(name))

    def write(self, df: DataFrame, name: str, mode: str = "append", merge_condition: str | None = None,
              merge_keys: Sequence[str] | None = None) -> None:
        if mode == "append":
            self.append(df, name)
        elif mode == "overwrite":
            self.replace(df, name)
        elif mode == "merge":
            if not merge_condition and merge_keys:
                merge_condition = " AND ".join(f"tgt.`{k}` = src.`{k}`" for k in merge_keys)
            if not merge_condition:
                raise ValueError("merge needs merge_condition or merge_keys")
            self.merge(df, name, merge_condition, keys=merge_keys)
        else:
            raise ValueError(f"unknown write mode {mode!r}; expected one of {MODES}")

    def write_clustered(self, name: str, cluster_by: Sequence[str], max_records_per_file: int = 1_000_000) -> None:
        """Rewrites a table into few files ordered by ``cluster_by``: range partitions on the
        clustering columns, sorted inside, at most ``max_records_per_file`` rows per file."""
        df = self.read(name)
        rows = df.count()
        parts = max(1, math.ceil(rows / max_records_per_file))
        keys = [q(c) for c in cluster_by]
        ordered = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
        loc = self._new_location(name)
        ordered.write.option("maxRecordsPerFile", max_records_per_file).parquet(loc)
        self.spark.sql(f"ALTER TABLE {self.ident(name)} SET LOCATION '{loc}'")
        self.spark.catalog.refreshTable(self.ident(name))


def string_schema(columns: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
