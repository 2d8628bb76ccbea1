"""Load-tagged Parquet tables.

A table is a folder of Parquet files partitioned by ``_load_date``. Every append is one *load*
and tags its rows with ``_load_id`` (increasing), ``_loaded_at`` and ``_load_date`` (the day of
``_loaded_at``). The table's ordered column list lives beside the data in ``_schema_log``, an
append-only Parquet log of schema versions (underscore folders are invisible to data scans).

Every append also leaves a row in ``_load_log``, after its data: loads without rows are known from it,
and an append under a load id that the table already has writes nothing. A job that stopped half-way
can therefore be run again with the same load ids.

Because rows carry their load, history is a ``groupBy``, an as-of read is a filter, and
maintenance rewrites partitions with dynamic partition overwrite. Reads apply the logged
schema, so files written before a column was added read NULL for it, with no footer merging
across files. One writer per table is assumed.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.tables import fs

LOAD_ID, LOADED_AT, LOAD_DATE = "_load_id", "_loaded_at", "_load_date"
LOAD_FIELDS = [
    T.StructField(LOAD_ID, T.LongType()),
    T.StructField(LOADED_AT, T.TimestampType()),
    T.StructField(LOAD_DATE, T.DateType()),
]
RESERVED = {LOAD_ID, LOADED_AT, LOAD_DATE}
LOG_SCHEMA = T.StructType([T.StructField("load_id", T.LongType()), T.StructField("loaded_at", T.TimestampType()),
                           T.StructField("row_count", T.LongType()), T.StructField("expired", T.BooleanType())])


class TableNotFound(LookupError):
    pass


class LoadTable:
    """A load-tagged Parquet table at ``path``."""

    def __init__(self, spark: SparkSession, path: str, name: str | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name or self.path.rsplit("/", 1)[-1]

    # -- schema -------------------------------------------------------------------------
    @property
    def _schema_log(self) -> str:
        return f"{self.path}/_schema_log"

    def exists(self) -> bool:
        return fs.exists(self.spark, self._schema_log)

    def require(self) -> None:
        if not self.exists():
            raise TableNotFound(f"table {self.name} does not exist at {self.path}")

    def data_schema(self) -> T.StructType:
        """The table's data columns in table order (load columns excluded)."""
        self.require()
        log = self.spark.read.parquet(self._schema_log)
        latest = log.orderBy(F.col("version").desc()).select("schema_json").first()
        return T.StructType.fromJson(json.loads(latest[0]))

    def _log_schema(self, schema: T.StructType) -> None:
        version = 0
        if self.exists():
            version = self.spark.read.parquet(self._schema_log).agg(F.max("version")).first()[0] + 1
        row = self.spark.createDataFrame([(version, json.dumps(schema.jsonValue()))],
                                         "version bigint, schema_json string")
        row.coalesce(1).write.mode("append").parquet(self._schema_log)

    def create(self, schema: T.StructType) -> None:
        """Create the table with the given data columns, each named once."""
        check_names([f.name for f in schema.fields])
        if self.exists():
            raise FileExistsError(f"table {self.name} already exists")
        self._log_schema(T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))

    def add_columns(self, fields: list[T.StructField]) -> None:
        """Additive evolution: append new columns; older rows read NULL for them."""
        if not fields:
            return
        current = self.data_schema()
        check_names([f.name for f in current.fields] + [f.name for f in fields])
        self._log_schema(T.StructType(current.fields + [T.StructField(f.name, f.dataType, True)
                                                        for f in fields]))

    # -- reads --------------------------------------------------------------------------
    def full_schema(self) -> T.StructType:
        """Columns as the files have them: data columns under their stored names, then the load columns."""
        data = self.data_schema()
        names = stored_names(data.names)
        return T.StructType([T.StructField(names[f.name], f.dataType) for f in data.fields] + LOAD_FIELDS)

    def _has_rows(self) -> bool:
        return any(d.startswith(f"{LOAD_DATE}=") for d in fs.list_dirs(self.spark, self.path))

    def stored_names(self) -> dict[str, str]:
        """The name under which :meth:`read` gives each data column (see :func:`stored_names`)."""
        return stored_names(self.data_schema().names)

    def read(self) -> DataFrame:
        """All rows, data columns in table order under their stored names, then the load columns.

        A view over the result follows later appends of this session, once the table has rows.
        """
        schema = self.full_schema()
        if not self._has_rows():
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self.path).select(*map(quoted, schema.names))

    @property
    def _load_log(self) -> str:
        return f"{self.path}/_load_log"

    def load_log(self) -> DataFrame:
        """One row per append in the order of ids: load_id, loaded_at, row_count as written, and whether it expired since."""
        if not fs.exists(self.spark, self._load_log):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        log = self.spark.read.schema(LOG_SCHEMA).parquet(self._load_log)
        return log.groupBy("load_id").agg(F.max("loaded_at").alias("loaded_at"), F.max("row_count").alias("row_count"),
                                          F.bool_or("expired").alias("expired"))

    def log_loads(self, loads: DataFrame) -> None:
        """Add (load_id, loaded_at, row_count, expired) to the load log."""
        # Not coalesce: the one task that writes the file would also compute ``loads``.
        loads.select(*[F.col(c.name).cast(c.dataType) for c in LOG_SCHEMA]).repartition(1).write.mode("append").parquet(self._load_log)

    def history(self) -> DataFrame:
        """One row per live load: load_id, loaded_at, row_count; loads without rows included."""
        self.require()
        empty = self.load_log().where("row_count = 0 AND NOT expired").select("load_id", "loaded_at", "row_count")
        return load_history(self.read()).unionByName(empty)

    def as_of_load(self, load_id: int) -> DataFrame:
        """The table as it stood right after load ``load_id`` (an error if not a live load)."""
        if self.load_log().where(f"row_count = 0 AND NOT expired AND load_id = {int(load_id)}").count():
            return up_to_load(self.read(), load_id)
        return as_of_load(self.read(), load_id)

    def last_load(self) -> tuple[int, dt.datetime | None]:
        """The greatest load id and load time, (0, None) before the first load."""
        both = self.read().select(LOAD_ID, LOADED_AT).union(self.load_log().select("load_id", "loaded_at"))
        top = both.agg(F.max(LOAD_ID), F.max(LOADED_AT)).first()
        return int(top[0] or 0), top[1]

    def next_load_id(self) -> int:
        return self.last_load()[0] + 1

    # -- writes -------------------------------------------------------------------------
    def append(self, df: DataFrame, load_id: int, loaded_at: dt.datetime) -> int:
        """Append ``df`` as one load; returns its row count (zero rows allowed).

        The batch is aligned to the table by name: absent columns are NULL-padded and an
        unknown column is an error (evolve the table first).
        """
        schema = T.StructType(self.full_schema().fields[:-len(LOAD_FIELDS)])
        unknown = [c for c in df.columns if c not in schema.names]
        if unknown:
            raise ValueError(f"columns {unknown} are not in table {self.name}; add them first")
        at = F.lit(utc(loaded_at)).cast("timestamp")
        tagged = (align(df, schema).withColumn(LOAD_ID, F.lit(load_id).cast("bigint"))
                  .withColumn(LOADED_AT, at).withColumn(LOAD_DATE, F.to_date(F.col(LOADED_AT))))
        load = self.spark.range(1).select(F.lit(load_id).cast("bigint").alias("load_id"), at.alias("loaded_at"))
        return self.append_loads(tagged, load).first()["row_count"]

    def append_tagged(self, tagged: DataFrame) -> DataFrame:
        """Append rows that carry their load columns (many loads in one write); returns what :meth:`append_loads` does."""
        loads = tagged.where(F.col(LOAD_ID).isNotNull()).groupBy(F.col(LOAD_ID).alias("load_id")).agg(F.max(LOADED_AT).alias("loaded_at"))
        return self.append_loads(tagged, loads)

    def append_loads(self, tagged: DataFrame, loads: DataFrame) -> DataFrame:
        """Append the rows of ``loads`` (load_id, loaded_at) in one write; returns their rows of the load log.

        ``tagged`` rows carry their load columns, and a load may have none. Loads that the table has
        already are left as they are: those in the load log, and those whose rows were written by a
        job that stopped before it logged them. Row counts are those of the stored rows.
        """
        rows = align(tagged, self.full_schema())
        day = F.to_date("loaded_at")
        first, last = loads.agg(F.min(day), F.max(day)).first()
        touched = F.col(LOAD_DATE).between(F.lit(first), F.lit(last))  # so that only these partitions are read
        if self._has_rows() or fs.exists(self.spark, self._load_log):
            known = self.load_log().select("load_id").union(self.read().where(touched).select(LOAD_ID)).distinct()
            known = known.join(loads, "load_id", "left_semi").select(F.col("load_id").alias(LOAD_ID)).checkpoint()
            if not known.isEmpty():
                rows = rows.join(known, LOAD_ID, "left_anti").select(*map(quoted, rows.columns))
        # A task sorts its rows by day before it writes them, so days are dealt out in shares of bounded size.
        rows.hint("rebalance", F.col(LOAD_DATE)).write.mode("append").partitionBy(LOAD_DATE).parquet(self.path)
        refresh_views(self.spark)
        counts = load_history(self.read().where(touched)).select("load_id", "row_count")
        new = loads.join(self.load_log(), "load_id", "left_anti").join(counts, "load_id", "left")
        self.log_loads(new.select("load_id", "loaded_at", F.coalesce("row_count", F.lit(0)).alias("row_count"), F.lit(False).alias("expired")))
        return self.load_log().join(loads.select("load_id"), "load_id", "left_semi")


def utc(moment: dt.datetime) -> dt.datetime:
    """A time without a zone is UTC, whatever the zone of the machine."""
    return moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc)


def quoted(name: str) -> str:
    """A column name as a reference, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def align(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df`` by name, NULL for absent ones, cast to type."""
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(quoted(f.name)).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def refresh_views(spark: SparkSession) -> None:
    """Let the session's temporary views list their files anew, so that they show what was appended."""
    for view in spark.catalog.listTables():
        if view.isTemporary:
            spark.catalog.refreshTable(quoted(view.name))


def check_names(names: list[str]) -> None:
    """Refuse a name that comes twice; names that differ by case are different names."""
    twice = sorted({n for n in names if names.count(n) > 1})
    if twice:
        raise ValueError(f"duplicate columns {twice}")


def stored_names(names: list[str]) -> dict[str, str]:
    """Column names for files and DataFrames, where case doesn't count and load columns have their own.

    A name keeps its text unless an earlier column or a load column took it in some case; it then
    ends in ~2, ~3 and so on. Columns are only ever added at the end, so stored names never change.
    """
    taken, out = set(RESERVED), {}
    for name in names:
        stored, n = name, 1
        while stored.lower() in taken:
            n += 1
            stored = f"{name}~{n}"
        taken.add(stored.lower())
        out[name] = stored
    return out


def load_history(df: DataFrame) -> DataFrame:
    """One row per non-NULL load id: its latest load time and its row count."""
    return (df.where(F.col(LOAD_ID).isNotNull()).groupBy(F.col(LOAD_ID).alias("load_id"))
            .agg(F.max(LOADED_AT).alias("loaded_at"), F.count(F.lit(1)).alias("row_count")))


def as_of_load(df: DataFrame, load_id: int) -> DataFrame:
    """Rows of loads up to ``load_id`` (rows whose load expired count as older than all).

    The id must be a live load of the table; checking it reads one column with the
    equality pushed to the Parquet scan.
    """
    found = df.where(F.col(LOAD_ID) == F.lit(load_id)).select(LOAD_ID).limit(1).count()
    if not found:
        raise KeyError(f"{load_id} is not a live load id of the table")
    return up_to_load(df, load_id)


def up_to_load(df: DataFrame, load_id: int) -> DataFrame:
    return df.where(F.col(LOAD_ID).isNull() | (F.col(LOAD_ID) <= F.lit(load_id)))


def resolve_time(df: DataFrame, as_of: dt.datetime) -> int:
    """The greatest live load whose load time is at or before ``as_of``."""
    hist = load_history(df).where(F.col("loaded_at") <= F.lit(utc(as_of)).cast("timestamp"))
    best = hist.agg(F.max("load_id")).first()[0]
    if best is None:
        raise KeyError(f"no load at or before {as_of}")
    return int(best)


def lower_median_load_id(df: DataFrame) -> int:
    """The ceil(n/2)-th smallest of the n distinct non-NULL load ids (exact, distributed)."""
    ids = df.where(F.col(LOAD_ID).isNotNull()).select(LOAD_ID).distinct()
    n = ids.count()
    if n == 0:
        raise KeyError("the table has no loads")
    k = (n + 1) // 2
    # Exact order statistic without collecting: the k-th smallest is the smallest id whose
    # rank (count of ids at or below it) reaches k; ranks come from a sorted, ranked scan.
    from feedwright.operators.ranking import global_rank
    ranked = global_rank(ids, [F.col(LOAD_ID)], "rank")
    return int(ranked.where(F.col("rank") == k).first()[LOAD_ID])
