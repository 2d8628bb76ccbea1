"""Load-tagged tables: create, evolve, append, history, as-of reads, compaction and expiry."""

import datetime as dt

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedwright.sources import listing
from feedwright.tables.store import LoadTable, TableNotFound


def _table(spark, scratch):
    table = LoadTable(spark, f"{scratch}/raw.db/events")
    table.create(T.StructType([T.StructField("event_id", T.StringType()), T.StructField("amount", T.DoubleType())]))
    return table


def test_append_evolve_history(spark, scratch):
    table = _table(spark, scratch)
    day = dt.datetime(2026, 3, 1)
    df = spark.createDataFrame([("e1", 1.0), ("e2", 2.0)], "event_id string, amount double")
    assert table.append(df, 1, day) == 2
    assert table.append(df, 2, day + dt.timedelta(days=1)) == 2
    assert table.append(spark.createDataFrame([], "event_id string, amount double"), 3, day) == 0
    table.add_columns([T.StructField("currency", T.StringType())])
    with_cur = spark.createDataFrame([("e3", None, "EUR")], "event_id string, amount double, currency string")
    assert table.append(with_cur, 4, day + dt.timedelta(days=2)) == 1
    rows = table.read()
    assert rows.columns[:3] == ["event_id", "amount", "currency"]
    assert rows.where("currency is null").count() == 4
    hist = sorted((h.load_id, h.row_count) for h in table.history().collect())
    assert hist == [(1, 2), (2, 2), (3, 0), (4, 1)]
    assert table.append(df, 4, day) == 1 and table.read().count() == 5  # the table has load 4 already
    assert table.as_of_load(2).count() == 4 and table.as_of_load(3).count() == 4
    with pytest.raises(KeyError):
        table.as_of_load(99)
    with pytest.raises(ValueError):
        table.add_columns([T.StructField("amount", T.DoubleType())])
    table.add_columns([T.StructField("Amount", T.DoubleType())])  # another column: names compare exactly
    assert table.read().where("`Amount~2` IS NULL AND amount = 1.0").count() == 2
    with pytest.raises(TableNotFound):
        LoadTable(spark, f"{scratch}/raw.db/missing").history()


def test_listing_rules(spark):
    t = dt.datetime(2026, 3, 1)
    rows = [("/warehouse/raw.db/ev/_load_date=2026-03-01/part-0.parquet", 10, t, 5),
            ("/warehouse/raw.db/ev/_load_date=2026-03-01/part-0.parquet", 12, t + dt.timedelta(1), 6),
            ("/warehouse/raw.db/ev/_load_date=2026-03-01/part-1.parquet", 0, t, None),
            ("/warehouse/raw.db/ev/_load_date=__HIVE_DEFAULT_PARTITION__/p.parquet", 7, t, 1),
            ("/warehouse/raw.db/ev/p.parquet", 7, t, 1),
            ("/warehouse/raw.db/ev/_temporary/0/p.parquet", 7, t, 1),
            ("/warehouse/raw.db/ev/_load_date=2026-03-01/.p.parquet.crc", 7, t, None),
            ("/warehouse/raw.db/ev/_load_date=2026-03-01/_SUCCESS", 0, t, None),
            ("/warehouse/Raw.db/Ev/p.parquet", 1, t, 1)]
    df = spark.createDataFrame(rows, "file_path string, file_size_bytes bigint, modified_at timestamp, record_count bigint")
    inv = {(r.namespace, r.table_name): r for r in listing.table_inventory(df).collect()}
    ev = inv[("raw", "ev")]
    assert (ev.data_files, ev.total_bytes, ev.total_records, ev.unknown_record_files, ev.partitions) == (4, 26, 8, 1, 2)
    assert ("Raw", "Ev") in inv
    cand = {(r.table_name, r.partition_value): r for r in listing.compaction_candidates(df, 100).collect()}
    # unpartitioned files and the default partition both count as the NULL partition
    assert set(cand) == {("raw.ev", "2026-03-01"), ("raw.ev", None)}
    assert cand[("raw.ev", "2026-03-01")].planned_files == 1 and cand[("raw.ev", None)].small_files == 2
    assert {r.table_name for r in listing.namespace_tables(df, "raw").collect()} == {"ev"}
    assert listing.namespace_tables(df, "nothing").count() == 0


def test_logging_loads_leaves_their_computation_spread(spark, scratch):
    task = F.udf(lambda: TaskContext.get().partitionId(), "bigint").asNondeterministic()
    table = LoadTable(spark, f"{scratch}/t")
    table.log_loads(spark.range(0, 4, 1, 4).select(F.col("id").alias("load_id"), F.lit("2026-04-01").alias("loaded_at"),
                                                   task().alias("row_count"), F.lit(False).alias("expired")))
    assert {r["row_count"] for r in table.load_log().collect()} == {0, 1, 2, 3}
