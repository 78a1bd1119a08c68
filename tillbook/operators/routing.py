"""Routing of log records into the four landed tables, and quarantine of the rest."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.events import EVENT_MEMBERS, route_of, whole_int
from tillbook.functions.time import utc_text
from tillbook.operators.records import RECORD_KEY, RECORDS_SQL, distinct_records, with_event
from tillbook.schemas import EXTENDED_COLUMNS, ROUTED_TYPES, ROUTES

# Column order of a landed file: the landed columns, then the record's place in the log.
LANDED_FILE_COLUMNS = [
    "raw_event", "timestamp", "Accept", "Host", "User_Agent", "event_type", "description",
    "Content_Length", "Accept_Encoding", "Connection", "Content_Type", "partition", "offset",
]

LANDED_SCHEMA_COLUMNS = [
    "route", "partition", "offset", "raw_event", "timestamp", "Accept", "Host", "User_Agent",
    "event_type", "description", "Content_Length", "Accept_Encoding", "Connection",
    "Content_Type",
]


def landed_columns(decoded: DataFrame, legacy: bool = False) -> DataFrame:
    """Project decoded records (``text``, ``ev``, envelope) onto the landed-table columns.

    Header members are read under their wire names and renamed; Content-Length becomes
    an int when it is a whole number, text or JSON number alike.  asset_prices keeps
    only the base columns, so its last four are null.

    ``legacy`` reproduces the tables of the original pipeline: headers were looked up
    under underscore names, so User_Agent and the last four columns stay null, and
    account inquiries land only under the ``return_account_info`` spelling.
    """
    ev = F.col("ev")
    extended = F.col("route") != F.lit("asset_prices")
    route = route_of(ev["event_type"])
    if legacy:
        route = F.when(ev["event_type"] != "return_account_information", route)
    none = F.lit(None).cast("string")
    return decoded.select(
        route.alias("route"),
        *RECORD_KEY,
        F.col("text").alias("raw_event"),
        utc_text(F.col("timestamp")).alias("timestamp"),
        ev["Accept"].alias("Accept"),
        ev["Host"].alias("Host"),
        (none if legacy else ev["User-Agent"]).alias("User_Agent"),
        ev["event_type"].alias("event_type"),
        ev["description"].alias("description"),
        (none.cast("int") if legacy else whole_int(ev["Content-Length"])).alias("Content_Length"),
        (none if legacy else ev["Accept-Encoding"]).alias("Accept_Encoding"),
        ev["Connection"].alias("Connection"),
        (none if legacy else ev["Content-Type"]).alias("Content_Type"),
    ).select(
        *[F.when(extended, F.col(c)).alias(c) if c in EXTENDED_COLUMNS else F.col(c)
          for c in LANDED_SCHEMA_COLUMNS])


def route_records(log: DataFrame, legacy: bool = False) -> DataFrame:
    """Every routed record once, with its route and landed columns (no shuffle but the
    de-duplication on (partition, offset))."""
    decoded = with_event(log, EVENT_MEMBERS).where(F.col("ev.event_type").isin(ROUTED_TYPES))
    rows = distinct_records(landed_columns(decoded, legacy))
    return rows.where(F.col("route").isNotNull()) if legacy else rows


def classify_records(log: DataFrame) -> DataFrame:
    """Every record once with ``route`` (null when unrouted) and ``reason`` for the rest.

    Reasons: null_value, not_json_object (malformed text, arrays, scalars), no_event_type
    (no member or not a string), unrouted_type (a type no route takes).
    """
    decoded = with_event(log)
    et = F.col("ev.event_type")
    reason = (F.when(F.col("value").isNull(), F.lit("null_value"))
              .when(~F.col("is_object"), F.lit("not_json_object"))
              .when(et.isNull(), F.lit("no_event_type"))
              .when(~et.isin(ROUTED_TYPES), F.lit("unrouted_type")))
    return distinct_records(decoded.select(
        *RECORD_KEY, route_of(et).alias("route"), reason.alias("reason"),
        F.when(reason == F.lit("unrouted_type"), et).alias("event_type"),
        F.col("text").alias("raw_event")))


def unroutable_records(log: DataFrame) -> DataFrame:
    """Records no landed table takes, with the reason (the quarantine)."""
    return (classify_records(log).where(F.col("route").isNull())
            .select(*RECORD_KEY, "reason", "event_type", "raw_event"))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, place = _file_system(spark, path)
    return bool(fs.exists(place))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, place = _file_system(spark, path)
    return bool(fs.exists(place) and fs.getFileStatus(place).isDirectory())


def land_routes(spark: SparkSession, log: DataFrame, out_root: str, legacy: bool = False
                ) -> dict[str, int]:
    """Write the four landed tables as Parquet under ``out_root`` in one pass over the log.

    asset_prices lands in folder ``return_asset_price``.  Refuses to run if any output
    folder exists.  The log is read, parsed, de-duplicated and written once, partitioned by
    route in a new folder under ``out_root``; the partitions are then renamed to the tables'
    folders, and what is left of that folder goes.  Records that match no route are written
    without their text, only to be counted.  Returns the number of distinct records per
    route and of unmatched records.
    """
    targets = {name: f"{out_root.rstrip('/')}/{folder}" for name, folder, _ in ROUTES}
    existing = [p for p in targets.values() if path_exists(spark, p)]
    if existing:
        raise FileExistsError(f"output folder already exists: {existing}")
    rows = landed_columns(with_event(log, EVENT_MEMBERS), legacy)
    empty = spark.createDataFrame([], rows.select(*LANDED_FILE_COLUMNS).schema)
    # A route that may be null would be sorted again for the write.
    rows = distinct_records(rows.withColumn("route", F.coalesce("route", F.lit("unmatched"))), sort_by="route")
    rows = rows.withColumn("raw_event", F.when(F.col("route") != "unmatched", F.col("raw_event")))
    stage = f"{out_root.rstrip('/')}/_landing-{uuid.uuid4().hex[:12]}"
    rows.select(*LANDED_FILE_COLUMNS, "route").write.partitionBy("route").parquet(stage)
    found = {r["route"]: r["count"] for r in spark.read.parquet(stage).groupBy("route").count().collect()}
    fs, _ = _file_system(spark, stage)
    for name, path in targets.items():
        part = _file_system(spark, f"{stage}/route={name}")[1]
        if fs.exists(part):
            if not fs.rename(part, _file_system(spark, path)[1]):
                raise OSError(f"could not move {part} to {path}; the rows stay in {stage}")
        else:
            empty.write.mode("errorifexists").parquet(path)
    fs.delete(_file_system(spark, stage)[1], True)
    counts = {name: int(found.get(name, 0)) for name in targets}
    counts["unmatched"] = int(found.get("unmatched", 0))
    return counts


def read_landed(spark: SparkSession, out_root: str) -> DataFrame:
    """Read the four landed tables back as one DataFrame with a ``route`` column."""
    parts = []
    for name, folder, _ in ROUTES:
        parts.append(spark.read.parquet(f"{out_root.rstrip('/')}/{folder}")
                     .withColumn("route", F.lit(name)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def register_tables(spark: SparkSession, out_root: str) -> None:
    """Declare the four landed tables by name for ad-hoc SQL, or point known ones to ``out_root``.

    Harmless when repeated. Tables are refreshed, so rows landed since the last query are seen.
    """
    for name, folder, _ in ROUTES:
        path = f"{out_root.rstrip('/')}/{folder}"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {name}")


def _landed_day() -> F.Column:
    """The UTC date of a landed record's time."""
    return F.substring("timestamp", 1, 10).cast("date")


def compact_table(spark: SparkSession, name: str, new_path: str) -> None:
    """Rewrite a declared landed table into few files by day, and then point its name to them.

    The rows are dealt by day; Spark splits large days and joins small ones into files of its advisory
    size. The new files must have as many rows as the table, and the same ones by a sum of their hashes;
    the old rows are counted and hashed while they are rewritten. Only then does the name change over, in
    one step of the catalogue; until then, and after any failure, it stands for the old files. These stay,
    since readers may be at work on them. Rows that are landed meanwhile go to the old folder, so a stream
    should land elsewhere or rest. The table has the column ``day`` afterwards, by which reads can skip files.
    """
    old = spark.table(name).select(*LANDED_FILE_COLUMNS)
    marks = [F.count(F.lit(1)).alias("n_rows"), F.sum(F.xxhash64(*LANDED_FILE_COLUMNS).cast("decimal(38,0)")).alias("hashes")]
    read = Observation()
    (old.observe(read, *marks).withColumn("day", _landed_day()).hint("rebalance", "day")
     .write.partitionBy("day").parquet(new_path))
    after = spark.read.schema(old.schema).parquet(new_path).agg(*marks).first().asDict()
    if not after["n_rows"] or read.get != after:
        # Of an empty table nothing is observed, and of a task that had to run again too much: read the old rows again.
        before = old.agg(*marks).first().asDict()
        if before != after:
            raise ValueError(f"{name} has {before['n_rows']} rows, its copy in {new_path} {after['n_rows']} or other ones; nothing was changed")
    # This also drops what the session knows of the old files; a refresh would only list the new ones again.
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{new_path}'")


def landed_files_by_day(spark: SparkSession) -> DataFrame:
    """Rows and files of every day of the four declared tables."""
    parts = [spark.table(name).select(F.lit(name).alias("route"), _landed_day().alias("day"), F.col("_metadata.file_path").alias("file"))
             for name, _, _ in ROUTES]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    of_file = rows.groupBy("route", "day", "file").agg(F.count(F.lit(1)).alias("n"))
    return of_file.groupBy("route", "day").agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).cast("int").alias("n_files"))


def list_tables(spark: SparkSession) -> DataFrame:
    """Tables declared in the current database."""
    return spark.sql("SHOW TABLES")


def describe(spark: SparkSession, name: str) -> DataFrame:
    """Columns and types of a declared table."""
    return spark.sql(f"DESCRIBE TABLE {name}")


# Reference SQL (DuckDB): every routed record once, with the landed columns.
ROUTED_RECORDS_SQL = RECORDS_SQL + """
, routed AS (
  SELECT *, CASE
      WHEN event_type IN ('return_asset_price', 'return_account_info', 'return_account_information')
        THEN 'asset_prices'
      WHEN event_type IN ('open_account', 'delete_account') THEN 'account_status'
      WHEN event_type IN ('buy_asset', 'sell_asset') THEN 'asset_transactions'
      WHEN event_type IN ('make_deposit', 'make_withdrawal') THEN 'cash_transactions' END AS route,
    timezone('UTC', "timestamp") AS utc_ts
  FROM ev
), cols AS (
  SELECT route, "partition", "offset", raw AS raw_event,
    strftime(utc_ts, '%Y-%m-%d %H:%M:%S') || CASE WHEN microsecond(utc_ts) % 1000000 = 0 THEN ''
      ELSE '.' || rtrim(lpad(CAST(microsecond(utc_ts) % 1000000 AS VARCHAR), 6, '0'), '0') END
      AS "timestamp",
    CASE WHEN json_type(j, '$.Accept') = 'VARCHAR' THEN j ->> '$.Accept' END AS Accept,
    CASE WHEN json_type(j, '$.Host') = 'VARCHAR' THEN j ->> '$.Host' END AS Host,
    CASE WHEN json_type(j, '$."User-Agent"') = 'VARCHAR' THEN j ->> '$."User-Agent"' END AS User_Agent,
    event_type, description,
    CASE WHEN route <> 'asset_prices' AND regexp_full_match(j ->> '$."Content-Length"', '-?[0-9]+')
      THEN TRY_CAST(j ->> '$."Content-Length"' AS INTEGER) END AS Content_Length,
    CASE WHEN route <> 'asset_prices' AND json_type(j, '$."Accept-Encoding"') = 'VARCHAR'
      THEN j ->> '$."Accept-Encoding"' END AS Accept_Encoding,
    CASE WHEN route <> 'asset_prices' AND json_type(j, '$.Connection') = 'VARCHAR'
      THEN j ->> '$.Connection' END AS Connection,
    CASE WHEN route <> 'asset_prices' AND json_type(j, '$."Content-Type"') = 'VARCHAR'
      THEN j ->> '$."Content-Type"' END AS Content_Type
  FROM routed WHERE route IS NOT NULL
)
SELECT * FROM cols
"""

UNROUTABLE_RECORDS_SQL = RECORDS_SQL + """
, r AS (
  SELECT "partition", "offset", raw, j, event_type,
    CASE WHEN value IS NULL THEN 'null_value'
      WHEN j IS NULL THEN 'not_json_object'
      WHEN event_type IS NULL THEN 'no_event_type'
      WHEN event_type NOT IN ('return_asset_price', 'return_account_info', 'return_account_information',
        'open_account', 'delete_account', 'buy_asset', 'sell_asset', 'make_deposit', 'make_withdrawal')
        THEN 'unrouted_type' END AS reason
  FROM ev
)
SELECT "partition", "offset", reason,
  CASE WHEN reason = 'unrouted_type' THEN event_type END AS event_type, raw AS raw_event
FROM r WHERE reason IS NOT NULL
"""
