"""Reference SQL (DuckDB dialect) for the weather models, stated directly over ``weather_raw``.

The tests run these statements with DuckDB and compare them with the Spark jobs. They are
written independently of the DataFrame code: plain SQL, text patterns and casts.
"""

# Staged readings: typed rows, the latest fetch per (slot, place), the key and the day.
_STAGED_CTE = r"""
with src as (
  select *, regexp_replace(event_time, '^\s+|\s+$', '', 'g') as slot_text
  from weather_raw
  where event_time is not null
), typed as (
  select
    case
      when regexp_matches(slot_text, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d$')
        and regexp_matches(slot_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$')
        then try_cast(replace(slot_text, 'T', ' ') as timestamp)
      when regexp_matches(slot_text, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$')
        then try_cast(replace(slot_text, 'T', ' ') as timestamp)
    end as event_ts,
    case when isnan(temperature_2m) then null else temperature_2m end as temperature_2m,
    relative_humidity_2m,
    case when isnan(wind_speed_10m) then null else wind_speed_10m end as wind_speed_10m,
    case when isnan(precipitation) then null else precipitation end as precipitation,
    case when isnan(surface_pressure) then null else surface_pressure end as surface_pressure,
    weather_code,
    case when isnan(latitude) then null else latitude end as latitude,
    case when isnan(longitude) then null else longitude end as longitude,
    timezone,
    case when regexp_matches(fetched_at, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
      then try_cast(regexp_extract(fetched_at, '^([0-9T:.-]+)', 1) as timestamp)
           - to_minutes(case when regexp_matches(fetched_at, '[+-]\d{2}:\d{2}$')
               then (case when substr(fetched_at, -6, 1) = '-' then -1 else 1 end)
                    * (cast(substr(fetched_at, -5, 2) as integer) * 60 + cast(substr(fetched_at, -2, 2) as integer))
               else 0 end)
    end as fetched_at,
    _load_id,
    event_time as raw_slot_text
  from src
), ranked as (
  select *, row_number() over (
    partition by event_ts, latitude, longitude
    order by fetched_at desc nulls last, _load_id desc nulls last, raw_slot_text asc nulls last,
             temperature_2m asc nulls last, relative_humidity_2m asc nulls last,
             wind_speed_10m asc nulls last, precipitation asc nulls last,
             surface_pressure asc nulls last, weather_code asc nulls last,
             timezone asc nulls last) as rn
  from typed
), staged as (
  select event_ts, temperature_2m, relative_humidity_2m, wind_speed_10m, precipitation,
         surface_pressure, weather_code, latitude, longitude, timezone, fetched_at,
         md5(strftime(event_ts, '%Y-%m-%d %H:%M:%S') || '|'
             || case when latitude = 0 then '0.0' else cast(latitude as varchar) end || '|'
             || case when longitude = 0 then '0.0' else cast(longitude as varchar) end) as event_id,
         cast(event_ts as date) as event_date
  from ranked where rn = 1
), mart as (
  select event_date, latitude, longitude,
         max(temperature_2m) as max_temperature_2m,
         min(temperature_2m) as min_temperature_2m,
         avg(temperature_2m) as avg_temperature_2m,
         avg(relative_humidity_2m) as avg_humidity,
         max(wind_speed_10m) as max_wind_speed,
         sum(precipitation) as total_precipitation,
         avg(surface_pressure) as avg_surface_pressure,
         count(*) as hourly_records,
         max(fetched_at) as last_fetched_at
  from staged group by event_date, latitude, longitude
)
"""

STAGED_WEATHER_SQL = _STAGED_CTE + "select * from staged"

DAILY_WEATHER_MART_SQL = _STAGED_CTE + "select * from mart"

DASHBOARD_KPIS_SQL = _STAGED_CTE + """
select avg(avg_temperature_2m) as avg_daily_temperature, max(max_wind_speed) as max_wind_speed,
       coalesce(sum(total_precipitation), 0.0) as total_precipitation,
       cast(count(*) as bigint) as mart_rows
from mart"""

CHECK_NOT_NULL_SQL = _STAGED_CTE + """
select 'raw' as relation, 'event_time' as column_name,
       cast(count(*) filter (where event_time is null) as bigint) as failures
from weather_raw
union all select 'staging', 'event_id', cast(count(*) filter (where event_id is null) as bigint) from staged
union all select 'staging', 'event_ts', cast(count(*) filter (where event_ts is null) as bigint) from staged
union all select 'staging', 'event_date', cast(count(*) filter (where event_date is null) as bigint) from staged
union all select 'mart', 'event_date', cast(count(*) filter (where event_date is null) as bigint) from mart
union all select 'mart', 'latitude', cast(count(*) filter (where latitude is null) as bigint) from mart
union all select 'mart', 'longitude', cast(count(*) filter (where longitude is null) as bigint) from mart
union all select 'mart', 'hourly_records', cast(count(*) filter (where hourly_records is null) as bigint) from mart
"""

CHECK_NOT_NULL_WITH_PASSED_SQL = ("select relation, column_name, failures, failures = 0 as passed from ("
                                  + CHECK_NOT_NULL_SQL + ")")

CHECK_UNIQUE_SQL = _STAGED_CTE + """
select event_id, cast(count(*) as bigint) as occurrences from staged
where event_id is not null group by event_id having count(*) > 1"""

PARSE_EVENT_TIMES_SQL = r"""
with t as (
  select distinct event_time, regexp_replace(event_time, '^\s+|\s+$', '', 'g') as s
  from weather_raw where event_time is not null
)
select event_time,
  case
    when regexp_matches(s, '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d$')
      or regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$')
    then try_cast(replace(s, 'T', ' ') as timestamp) end as event_ts,
  cast(case
    when regexp_matches(s, '^\d{4}-\d{2}-\d{2}T([01]\d|2[0-3]):[0-5]\d$')
      or regexp_matches(s, '^\d{4}-\d{2}-\d{2}[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?$')
    then try_cast(replace(s, 'T', ' ') as timestamp) end as date) as event_date
from t"""

RAW_NULL_FILTER_SQL = "select * from weather_raw where event_time is not null"

LOAD_HISTORY_SQL = """
select _load_id as load_id, max(_loaded_at) as loaded_at, cast(count(*) as bigint) as row_count
from weather_raw where _load_id is not null group by _load_id"""
