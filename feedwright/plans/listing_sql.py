"""Reference SQL (DuckDB dialect) for the warehouse listing jobs, stated over ``data_files``,
and for the latest response per place, over ``forecast_responses``."""

# Data files: visible '.parquet' paths under /warehouse/<ns>.db/<table>/, one row per path.
_FILES_CTE = r"""
with listed as (
  select *,
    regexp_extract(file_path, '^/warehouse/([^/]+)\.db/([^/]+)/', 1) as namespace,
    regexp_extract(file_path, '^/warehouse/([^/]+)\.db/([^/]+)/', 2) as tbl,
    nullif(nullif(regexp_extract(file_path, '/_load_date=([^/]*)/', 1), ''),
           '__HIVE_DEFAULT_PARTITION__') as partition_value,
    row_number() over (partition by file_path order by modified_at desc, file_size_bytes desc) as rn
  from data_files
  where file_path like '%.parquet'
    and regexp_matches(file_path, '^/warehouse/[^/]+\.db/[^/]+/')
    and len(list_filter(string_split(file_path, '/'),
            lambda c: (starts_with(c, '_') or starts_with(c, '.')) and not starts_with(c, '_load_date='))) = 0
), files as (select * from listed where rn = 1)
"""

COMPACTION_CANDIDATES_SQL = _FILES_CTE + """
select namespace || '.' || tbl as table_name, partition_value,
  cast(count(*) filter (where file_size_bytes < 134217728) as bigint) as small_files,
  cast(coalesce(sum(file_size_bytes) filter (where file_size_bytes < 134217728), 0) as bigint) as small_bytes,
  cast(count(*) as bigint) as total_files,
  cast(sum(file_size_bytes) as bigint) as total_bytes,
  cast(greatest(1, ceil(coalesce(sum(file_size_bytes) filter (where file_size_bytes < 134217728), 0)
                        / 134217728.0)) as bigint) as planned_files
from files group by 1, 2
having count(*) filter (where file_size_bytes < 134217728) >= 2"""

TABLE_INVENTORY_SQL = _FILES_CTE + """
select namespace, tbl as table_name, cast(count(*) as bigint) as data_files,
  cast(sum(file_size_bytes) as bigint) as total_bytes, cast(sum(record_count) as bigint) as total_records,
  cast(count(*) filter (where record_count is null) as bigint) as unknown_record_files,
  cast(count(distinct partition_value) + max(case when partition_value is null then 1 else 0 end) as bigint)
    as partitions,
  max(modified_at) as last_modified
from files group by 1, 2"""

NAMESPACE_TABLES_SQL = _FILES_CTE + """
select distinct namespace, tbl as table_name from files where namespace = 'raw'"""

LATEST_RESPONSE_PER_LOCATION_SQL = """
select location_id, response_id, fetched_at, http_status from forecast_responses
qualify row_number() over (partition by location_id
                           order by fetched_at desc, landed_at desc, response_id desc) = 1"""
