"""Streaming jobs over landing trip files.

Every job keeps its progress in a checkpoint folder, so a stopped job restarts
where it stopped.  Jobs that keep a table current do so from ``foreachBatch``
with idempotent writes: a replayed micro-batch rewrites exactly what it wrote
before.

By default a job processes everything that has landed and stops (Spark's
available-now trigger), then returns the table it maintains.  Given an
``interval`` such as "1 minute", it instead starts a long-running query with a
processing-time trigger and returns the ``StreamingQuery``; the table is read
with the same reader functions while it runs.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from zonecast.functions.surge import surge_level
from zonecast.functions.time import BIN_INTERVAL, as_utc_instant, utc_instant_to_ntz
from zonecast.operators.cells import cell_counts, with_ratios, with_surge_level
from zonecast.operators.upsert import CellStore, refresh_features, rows_of_groups, zone_groups_of
from zonecast.settings import ALERT_DER
from zonecast.sources.files import FILE_SCHEMA, read_tables
from zonecast.sources.tables import LABELLED_COLUMNS, LABELLED_SCHEMA, zone_group
from zonecast.sources.trips import TRIP_SCHEMA, standardize_trips
from zonecast.storage import is_complete, write_parquet, written
from zonecast.streaming.sources import trip_stream

TRIP_TABLE_SCHEMA = (
    "family STRING, pickup_ts TIMESTAMP_NTZ, dropoff_ts TIMESTAMP_NTZ, "
    "pickup_zone BIGINT, dropoff_zone BIGINT"
)

# Pickups this near to a day of service aren't stray, nor are those on quiet
# days between two days of service that are this near to each other.
EDGE_HOURS = 3
QUIET_DAYS = 8


def run(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery | None:
    """Start ``writer``.  Without ``interval``: process all input that has
    landed, then stop.  With it: keep running, one micro-batch per interval,
    and return the running query."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    if interval:
        return writer.trigger(processingTime=interval).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def ingest_trips(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame | StreamingQuery:
    """Append every landed trip record, standardized and tagged with its
    family, to the trip table at ``out_dir/trips``.

    The file sink commits each micro-batch in its own log, so a restart never
    writes a record twice or loses one; readers of the table see only
    committed files.
    """
    stream = trip_stream(spark, data_dir, with_family=True)
    writer = stream.writeStream.format("parquet").option("path", f"{out_dir}/trips").outputMode(
        "append"
    )
    query = run(writer, f"{out_dir}/checkpoint", interval)
    return query or read_trips(spark, out_dir)


def read_trips(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ingested trip table (committed files only)."""
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(f"{out_dir}/trips")


def maintain_cells(
    spark: SparkSession, data_dir: str, out_dir: str, features: bool = False,
    weather: DataFrame | None = None, interval: str | None = None,
) -> CellStore | StreamingQuery:
    """Merge each micro-batch of trip records into a cells table.

    Each micro-batch is merged as one batch of the cell store, named by the
    stream's id and the batch id, so a replayed micro-batch is recognised.  Optionally the
    per-zone feature rows of the touched zones (``out_dir/features``) and the
    weather-enriched cells of the touched dates (``out_dir/enriched``) are
    rewritten after each merge.
    """
    store = CellStore(spark, f"{out_dir}/store")
    checkpoint_dir = f"{out_dir}/checkpoint"
    stream_id: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not stream_id:
            stream_id.append(query_id(spark, checkpoint_dir))
        touched = store.merge(batch, f"stream {stream_id[0]} micro-batch {batch_id}")
        cells = store.cells()
        replayed = touched is None
        if replayed:
            # The run that merged this batch may have stopped before its derived
            # tables were written, so all of them are brought up to date.
            touched = cells.select("zone", F.col("time_bin").cast("date").alias("bin_date")).distinct()
        if features:
            full = replayed or not is_complete(spark, f"{out_dir}/features")
            refresh_features(cells, f"{out_dir}/features", None if full else touched)
        if weather is not None:
            enrich_dates(cells, touched, weather, f"{out_dir}/enriched")

    writer = trip_stream(spark, data_dir).writeStream.foreachBatch(merge)
    query = run(writer, checkpoint_dir, interval)
    return query or store


def maintain_by_zone(
    spark: SparkSession, data_dir: str, out_dir: str, derive: Callable[[DataFrame], DataFrame], schema: str,
    interval: str | None = None, files_per_batch: int | None = None,
) -> DataFrame | StreamingQuery:
    """Keep a table current that ``derive`` makes from the cells, zone by zone.

    Each micro-batch is merged into the cells; then the rows of the zones it touched are made anew and
    replace their old ones.  So the table always equals ``derive`` over all cells, whatever came late
    and wherever the job was stopped.  ``derive`` must work on each zone by itself and keep a ``zone``
    column.  Zones are stored in groups; a row without a zone marks each group, so that one which has lost
    all its rows is replaced too.
    """
    store = CellStore(spark, f"{out_dir}/store")
    checkpoint_dir, path = f"{out_dir}/checkpoint", f"{out_dir}/rows"
    stream_id: list[str] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        if not stream_id:
            stream_id.append(query_id(spark, checkpoint_dir))
        touched = store.merge(batch, f"stream {stream_id[0]} micro-batch {batch_id}")
        cells = store.cells()
        # Unknown after a stop between the merge and the end of its batch: then all zones are made anew.
        groups = written(zone_groups_of(cells if touched is None else touched), "touched-groups")
        rows = derive(rows_of_groups(cells, groups)).withColumn("zone_group", zone_group(F.col("zone")))
        (rows.unionByName(groups, allowMissingColumns=True).repartition("zone_group").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("zone_group").parquet(path))

    writer = trip_stream(spark, data_dir, files_per_batch=files_per_batch).writeStream.foreachBatch(merge)
    return run(writer, checkpoint_dir, interval) or read_by_zone(spark, out_dir, schema)


def read_by_zone(spark: SparkSession, out_dir: str, schema: str) -> DataFrame:
    """The table that ``maintain_by_zone`` keeps in ``out_dir``; empty before the first batch."""
    rows = read_tables(spark, out_dir, "rows", f"{schema}, zone_group INT")
    return rows.where("zone IS NOT NULL").drop("zone_group")


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id Spark keeps for a streaming query in its checkpoint folder.

    It stays the same across restarts from that checkpoint and changes when
    the checkpoint is new, so (id, batch id) names a micro-batch for good.
    """
    row = spark.read.schema("id STRING").json(f"{checkpoint_dir}/metadata").first()
    return row.id


def enrich_dates(cells: DataFrame, touched: DataFrame, weather: DataFrame, path: str) -> None:
    """Rewrite the weather-enriched cells of the dates a batch touched.

    Dates are the table's partitions, so the dynamic overwrite replaces each
    touched date and nothing else; cells never disappear, so a touched date
    always has rows to write.
    """
    dates = touched.select("bin_date").distinct()
    cells = cells.withColumn("bin_date", F.col("time_bin").cast("date")).join(
        dates, "bin_date", "left_semi"
    )
    enriched = cells.join(weather, "time_bin", "left").select(
        "time_bin", "zone", "demand", "supply", "der", "temp", "precip",
        F.col("time_bin").cast("date").alias("bin_date"),
    )
    (enriched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bin_date").parquet(path))


def read_features(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(LABELLED_SCHEMA).parquet(f"{out_dir}/features").select(
        *LABELLED_COLUMNS
    )


def read_enriched(spark: SparkSession, out_dir: str) -> DataFrame:
    schema = (
        "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, der DOUBLE, "
        "temp DOUBLE, precip DOUBLE, bin_date DATE"
    )
    return spark.read.schema(schema).parquet(f"{out_dir}/enriched").drop("bin_date")


ALERT_SCHEMA = (
    "time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT, der DOUBLE, surge_level STRING"
)


def maintain_alerts(
    spark: SparkSession, data_dir: str, out_dir: str, interval: str | None = None
) -> DataFrame | StreamingQuery:
    """Keep a table of cells whose DER is at least the alert level.

    Running counts per cell live in the streaming aggregation's state store.
    Each micro-batch emits the cells whose counts changed; the alert table
    drops those cells and adds back the ones that alert now, so a cell that
    crossed the level and fell back disappears.  The update rows carry full
    counts, so replaying a micro-batch writes the same table.  Every micro-batch
    writes a version of its own, from the last one finished before it, so a stop
    at any point leaves a whole table.
    """
    counts = cell_counts(trip_stream(spark, data_dir))

    def apply(batch: DataFrame, batch_id: int) -> None:
        changed = with_ratios(batch)
        alerting = changed.where(F.col("der") >= F.lit(ALERT_DER)).select(
            "time_bin", "zone", "demand", "supply", "der",
            surge_level(F.col("der")).alias("surge_level"),
        )
        kept = read_alerts(spark, out_dir, before=batch_id).join(
            changed.select("time_bin", "zone"), ["time_bin", "zone"], "left_anti"
        )
        write_parquet(kept.unionByName(alerting), f"{out_dir}/alerts/{batch_id}")

    writer = counts.writeStream.outputMode("update").foreachBatch(apply)
    query = run(writer, f"{out_dir}/checkpoint", interval)
    return query or read_alerts(spark, out_dir)


def read_alerts(spark: SparkSession, out_dir: str, before: int | None = None) -> DataFrame:
    """The newest finished alert table, of batches ``before`` the given one; empty at first."""
    files = read_tables(spark, f"{out_dir}/alerts", "*/part-*", FILE_SCHEMA, "binaryFile")
    versions = files.select(F.regexp_extract("path", r"/(\d+)/[^/]*$", 1).cast("int").alias("version")).distinct()
    if before is not None:
        versions = versions.where(F.col("version") < before)
    # Only the last version can be unfinished.
    last = [r.version for r in versions.orderBy(F.desc("version")).limit(2).collect()]
    newest = next((v for v in last if is_complete(spark, f"{out_dir}/alerts/{v}")), None)
    if newest is None:
        return spark.createDataFrame([], ALERT_SCHEMA)
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts/{newest}")


def _hour(pickup: Column) -> Column:
    """Hours from 1970 to a naive wall-clock time."""
    return F.unix_date(pickup.cast("date")) * 24 + F.hour(pickup)


def stray_hours(trips: DataFrame) -> tuple[list[int], int]:
    """The hours whose pickups stand apart from all days of service, and the end of service.

    A day of service has at least the square root of the busiest day's pickups,
    which is far above what broken clocks add to a day and far below a quiet
    day.  Hours up to ``EDGE_HOURS`` from such a day belong to it, as do quiet
    days between two that are at most ``QUIET_DAYS`` apart.  One number for each
    hour of the calendar reaches the Spark driver.
    """
    counted = trips.where(F.col("pickup_ts").isNotNull()).groupBy(_hour(F.col("pickup_ts")).alias("hour")).agg(F.count("*").alias("n"))
    hours = {r.hour: r.n for r in counted.collect()}
    days: Counter[int] = Counter()
    for hour, n in hours.items():
        days[hour // 24] += n
    least = max(days.values(), default=0) ** 0.5
    served = sorted(day for day, n in days.items() if n >= least)
    covered = set(served)
    for a, b in pairwise(served):
        if b - a <= QUIET_DAYS:
            covered.update(range(a, b))
    strange = [h for h in hours if not covered & {h // 24, (h - EDGE_HOURS) // 24, (h + EDGE_HOURS) // 24}]
    return sorted(strange), (served[-1] + 1) * 24 + EDGE_HOURS if served else 0


def watermarked_cells(
    spark: SparkSession, data_dir: str, out_dir: str, lateness: str = "2 hours",
    interval: str | None = None, files_per_batch: int | None = None,
) -> DataFrame | StreamingQuery:
    """Cells that close once the event-time watermark passes the end of their
    bin; records arriving later than ``lateness`` behind the newest pickup
    time seen are dropped, which bounds the aggregation state.

    Each bin is written once, when it closes (append mode into a file sink),
    with its demand and supply.  As in all Spark
    stateful operators, a record is dropped once it is older than the
    watermark of the previous micro-batch.

    Isolated pickup times don't move the watermark: one broken clock would
    otherwise close bins that still fill.  They are found among the files that
    have landed by the start (``stray_hours``), whatever period those cover; of
    records that land later, those a day or more ahead of the present are stray.
    Such records are kept in a table of their own (``read_strays``), written by
    a second query with the same trigger.  ``read_closed_cells`` counts them and adds
    them to the cells, so a time that only seemed strange, such as a quiet month's, is
    in the result all the same.
    """
    strange, served_until = stray_hours(standardize_trips(spark, data_dir))
    hour = _hour(F.col("pickup_ts"))
    ahead = (hour >= served_until) & (F.col("pickup_ts") >= F.localtimestamp() + F.expr("INTERVAL 1 DAY"))
    trips = trip_stream(spark, data_dir, files_per_batch=files_per_batch).where(F.col("pickup_ts").isNotNull())
    expected = ~(hour.isin(strange) | ahead)
    strays = trips.where(~expected).writeStream.format("parquet").option("path", f"{out_dir}/strays").outputMode("append")
    run(strays, f"{out_dir}/strays_checkpoint", interval)
    trips = trips.where(expected).withColumn("event_time", as_utc_instant(F.col("pickup_ts")))
    one, zero = F.lit(1), F.lit(0)
    contributions = trips.withWatermark("event_time", lateness).select(
        "event_time",
        F.inline(F.array(
            F.struct(F.col("pickup_zone").alias("zone"), one.alias("d"), zero.alias("s")),
            F.struct(F.col("dropoff_zone").alias("zone"), zero.alias("d"), one.alias("s")),
        )),
    ).where(F.col("zone").isNotNull())
    closed = contributions.groupBy(F.window("event_time", BIN_INTERVAL), "zone").agg(
        F.sum("d").alias("demand"), F.sum("s").alias("supply")
    )
    cells = closed.select(utc_instant_to_ntz(F.col("window.start")).alias("time_bin"), "zone", "demand", "supply")
    writer = cells.writeStream.format("parquet").option("path", f"{out_dir}/cells").outputMode("append")
    return run(writer, f"{out_dir}/checkpoint", interval) or read_closed_cells(spark, out_dir)


def read_closed_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cells that ``watermarked_cells`` has closed, and those of the records it set aside."""
    counts = spark.read.schema("time_bin TIMESTAMP_NTZ, zone BIGINT, demand BIGINT, supply BIGINT").parquet(f"{out_dir}/cells")
    both = counts.unionByName(cell_counts(read_strays(spark, out_dir))).groupBy("time_bin", "zone")
    return with_surge_level(with_ratios(both.agg(F.sum("demand").alias("demand"), F.sum("supply").alias("supply"))))


def read_strays(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records that ``watermarked_cells`` kept out of the stream's cells for their pickup time."""
    return spark.read.schema(TRIP_SCHEMA).parquet(f"{out_dir}/strays")
