"""Listing jobs and the latest response per place against their reference SQL."""

import datetime as dt

import duckdb
import pytest

from feedwright.plans import forecast_jobs, listing_sql, table_jobs


def _norm(rows):
    def v(x):
        if isinstance(x, dt.datetime) and x.tzinfo is not None:
            return x.replace(tzinfo=None)
        return x
    return sorted((tuple(v(x) for x in r) for r in rows), key=lambda t: [(x is None, str(x)) for x in t])


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.sql("set TimeZone='UTC'")
    for t in ("data_files", "forecast_responses"):
        con.sql(f"create view {t} as select * from '{data_dir}/odd/{t}.parquet'")
    return con


@pytest.mark.parametrize("job,sql", [
    (table_jobs.compaction_candidates, listing_sql.COMPACTION_CANDIDATES_SQL),
    (table_jobs.table_inventory, listing_sql.TABLE_INVENTORY_SQL),
    (table_jobs.namespace_tables, listing_sql.NAMESPACE_TABLES_SQL),
    (forecast_jobs.latest_response_per_location, listing_sql.LATEST_RESPONSE_PER_LOCATION_SQL),
])
def test_matches_reference_sql(spark, data_dir, duck, job, sql):
    got = job(spark, f"{data_dir}/odd").collect()
    assert _norm(got) == _norm(duck.sql(sql).fetchall())
