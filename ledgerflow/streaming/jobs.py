"""Streaming jobs over delivered export lines.

Every job takes the landing folder (or a single file) of delivered lines and a
work folder holding its checkpoint and outputs.  Calling a job again with the
same work folder resumes after the last committed micro-batch; nothing is
lost or applied twice.  Each job returns its final result as a DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions import strip_trailing_cr, utc_month
from ledgerflow.operators.watch import bounded_broadcast, watchlist_entries
from ledgerflow.sources.exports import read_table
from ledgerflow.streaming.lines import line_stream, parsed_stream, run_available, tx_rows, vout_rows


def _sink_parquet(stream: DataFrame, folder: str) -> DataFrame:
    """Append a stream to a Parquet folder (exactly once via the sink's own log) and read the folder."""
    run_available(stream.writeStream.format("parquet").option("path", f"{folder}/data").outputMode("append"),
                  f"{folder}/checkpoint")
    return stream.sparkSession.read.parquet(f"{folder}/data")


def _read_epochs(spark: SparkSession, folder: str, columns: StructType) -> DataFrame:
    """Every epoch written to `folder`, with column `epoch`; no rows when the folder does not exist yet.

    Any other error is raised: an unreadable earlier result must stop the job, not count as empty.
    """
    declared = StructType([*columns.fields]).add("epoch", "long")
    try:
        return spark.read.schema(declared).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], declared)


def first_deliveries(
    rows: DataFrame,
    keys: list[str],
    payload: list[str],
    work: str,
    summarise: Callable[[DataFrame], DataFrame] = lambda new: new,
) -> DataFrame:
    """The first delivery (smallest batch_id, then line_id) of every key, each key written once.

    A built-in streaming aggregation keeps, per key, the earliest delivery
    and the times of the first and last micro-batch that touched the key.
    Inside a micro-batch `current_timestamp()` is that micro-batch's own
    timestamp (recorded in the offset log and reused if the micro-batch is
    redone), so a key is new exactly when both times are equal.  A file that
    arrives late with a smaller batch_id therefore never repeats a key already
    written.  New rows, passed through `summarise`, are written per epoch,
    replacing a redone epoch's output.  All of it runs in the JVM with state in
    Spark's state store; `rows` needs batch_id, line_id, the keys and the
    payload columns.  Micro-batch times must not run backwards, which holds for
    Spark's recorded batch timestamps on a clock that is not set back.
    """
    spark = rows.sparkSession
    fields = ["batch_id", "line_id"] + [c for c in payload if c not in ("batch_id", "line_id")]
    tagged = rows.withColumn("_seen_at", F.current_timestamp())
    earliest = tagged.groupBy(*keys).agg(
        F.min(F.struct(*fields)).alias("_first"), F.min("_seen_at").alias("_born"), F.max("_seen_at").alias("_last")
    )
    out = f"{work}/data"

    def emit(batch: DataFrame, epoch: int) -> None:
        new = batch.where(F.col("_born") == F.col("_last"))
        columns = [F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in payload]
        _write_epoch(summarise(new.select(*columns)), out, epoch)

    run_available(earliest.writeStream.outputMode("update").foreachBatch(emit), f"{work}/checkpoint")
    return _read_epochs(spark, out, summarise(rows.select(*payload)).schema).drop("epoch")


def dedup_lines(spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """First delivery of every distinct (source, line) across the stream; blank lines dropped.

    Lines are keyed by source and a SHA-256 of the text; the seen-line state
    lives in the checkpointed state store, so it survives restarts.
    """
    text = strip_trailing_cr("line")
    lines = (
        line_stream(spark, landing, max_files_per_trigger)
        .withColumn("text", text)
        .where(~F.col("text").rlike(r"^\s*$"))
        .select("line_id", "batch_id", "source", F.sha2(F.col("text"), 256).alias("digest"))
    )
    return first_deliveries(lines, ["source", "digest"], ["line_id", "batch_id", "source"], work)


def watchlist_alerts(
    spark: SparkSession, landing: str, watchlist_path: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per output paid to a watched address, from its first delivery; replays raise nothing.

    The watchlist is small and static; it is broadcast to the stream once its size is checked.
    """
    watched = bounded_broadcast(
        watchlist_entries(read_table(spark, watchlist_path, "watchlist")).select("address", "category")
    )
    hits = vout_rows(parsed_stream(spark, landing, max_files_per_trigger)).join(watched, "address")
    columns = ["txid", "n", "address", "category", "amount_sat", "batch_id", "arrived_at"]
    return first_deliveries(hits.select(*columns, "line_id"), ["txid", "n"], columns, work)


def _first_delivery_stream(spark: SparkSession, work: str, columns: str) -> DataFrame:
    """What first_deliveries has written under `work`, as a stream of its own."""
    return spark.readStream.schema(columns).option("recursiveFileLookup", "true").parquet(f"{work}/data")


def watchlist_spends(
    spark: SparkSession,
    landing: str,
    watchlist_path: str,
    exported: DataFrame,
    work: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """One alert per delivered spend of an output held by a watched address, whichever of the two arrives first.

    `exported` has the clean outputs known from the start.  First deliveries of
    spends and of outputs to watched addresses are found first.  A stream join
    then meets them by outpoint: its state keeps every spend whose output may
    still come, and every such output that may still be spent.  Alerts are
    appended through the file sink's log, so replays and restarts add none.
    """
    entries = watchlist_entries(read_table(spark, watchlist_path, "watchlist")).select("address", "category")
    watched = bounded_broadcast(entries)
    parsed = parsed_stream(spark, landing, max_files_per_trigger)
    spent = parsed.where((F.col("source") == "vin") & F.col("prev_n").isNotNull())
    spend = ["txid", "prev_txid", "prev_n"]
    first_deliveries(spent.select(*spend, "batch_id", "line_id"), spend, [*spend, "batch_id"], f"{work}/spends")
    paid = vout_rows(parsed).select("txid", "n", "address", "amount_sat", "batch_id", "line_id")
    payload = ["txid", "n", "address", "amount_sat", "batch_id"]
    delivered = first_deliveries(paid, ["txid", "n"], payload, f"{work}/outputs", lambda new: new.join(watched, "address"))

    point = [F.col("txid").alias("prev_txid"), F.col("n").cast("long").alias("prev_n")]
    held = ["address", "category", "amount_sat"]
    # An exported output stays as it was exported, also when it is delivered again.
    again = exported.join(bounded_broadcast(delivered.select("txid", "n")), ["txid", "n"], "left_semi").select(*point).checkpoint()
    spends = _first_delivery_stream(spark, f"{work}/spends", "txid string, prev_txid string, prev_n long, batch_id long")
    outputs = _first_delivery_stream(
        spark, f"{work}/outputs", "txid string, n int, address string, amount_sat long, batch_id long, category string"
    )
    outputs = outputs.select(*point, *held, F.col("batch_id").alias("paid_batch"))
    new = spends.join(outputs.join(bounded_broadcast(again), ["prev_txid", "prev_n"], "left_anti"), ["prev_txid", "prev_n"])
    known = spends.join(exported.join(watched, "address").select(*point, *held), ["prev_txid", "prev_n"])
    alerts = new.select(*spend, *held, F.greatest("batch_id", "paid_batch").alias("batch_id")).unionByName(
        known.select(*spend, *held, "batch_id")
    )
    return _sink_parquet(alerts, f"{work}/alerts")


def latest_deliveries(rows: DataFrame, keys: list[str], payload: list[str], work: str) -> DataFrame:
    """The latest delivery (greatest batch_id, then line_id) of every key across the stream.

    A built-in streaming aggregation keeps each key's latest delivery in the
    state store; every micro-batch appends the new latest rows of the keys it
    touched, written per epoch so a redone epoch replaces its own output.  The
    latest row per key over that log is the current state.
    """
    spark = rows.sparkSession
    fields = ["batch_id", "line_id"] + [c for c in payload if c not in ("batch_id", "line_id")]
    latest = rows.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_latest"))
    log = f"{work}/latest"

    def append(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, log, epoch)

    run_available(latest.writeStream.outputMode("update").foreachBatch(append), f"{work}/checkpoint")
    touched = _read_epochs(spark, log, latest.schema)
    current = touched.groupBy(*keys).agg(F.max("_latest").alias("_latest"))
    return current.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in payload])


def running_address_totals(
    spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Received totals per address over the latest delivery of every outpoint.

    Per-outpoint state keeps the latest delivery, so replays count once and a
    re-sent outpoint moves to its new address.
    """
    rows = vout_rows(parsed_stream(spark, landing, max_files_per_trigger)).select(
        "txid", "n", "address", "amount_sat", "batch_id", "line_id"
    )
    current = latest_deliveries(rows, ["txid", "n"], ["address", "amount_sat"], work)
    return current.groupBy("address").agg(
        F.count(F.lit(1)).alias("outputs"),
        F.coalesce(F.sum("amount_sat"), F.lit(0).cast("bigint")).alias("total_sat"),
    )


def _latest_epoch(spark: SparkSession, folder: str, columns: str, before: int = 2**62) -> DataFrame:
    """Rows of the newest epoch below `before`; none before the first epoch."""
    table = _read_epochs(spark, folder, StructType.fromDDL(columns))
    newest = table.where(F.col("epoch") < before).agg(F.max("epoch")).first()[0]
    return table.where(F.col("epoch") == F.lit(newest)).drop("epoch")


def _write_epoch(df: DataFrame, folder: str, epoch: int) -> None:
    """Write one epoch's rows; a re-run of the same epoch replaces them."""
    df.write.mode("overwrite").parquet(f"{folder}/epoch={epoch}")


def monthly_counts_stream(
    spark: SparkSession, landing: str, work: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Monthly transaction counts kept up to date per micro-batch, each txid counted once.

    A txid counts in the UTC month of its latest delivery, which a built-in
    streaming aggregation keeps.  Every micro-batch logs the txids it touched
    and looks up the month each had before; the result table is the previous
    version plus these changes, written as a new version.
    """
    rows = tx_rows(parsed_stream(spark, landing, max_files_per_trigger)).select(
        "txid", utc_month("time_s").alias("month"), "batch_id", "line_id"
    )
    latest = rows.groupBy("txid").agg(F.max(F.struct("batch_id", "line_id", "month")).alias("latest"))
    results = f"{work}/results"
    log = f"{work}/latest"
    counts = "month string, tx_count long"

    def update(batch: DataFrame, epoch: int) -> None:
        _write_epoch(batch, log, epoch)
        logged = _read_epochs(batch.sparkSession, log, latest.schema)
        touched = logged.where(F.col("epoch") == epoch)
        before = (
            logged.where(F.col("epoch") < epoch)
            .join(touched.select("txid"), "txid", "left_semi")
            .groupBy("txid")
            .agg(F.max("latest").alias("latest"))
        )
        month = F.col("latest.month").alias("month")
        changes = (
            touched.select(month, F.lit(1).cast("long").alias("tx_count"))
            .unionByName(before.select(month, F.lit(-1).cast("long").alias("tx_count")))
            .unionByName(_latest_epoch(batch.sparkSession, results, counts, epoch))
        )
        table = changes.groupBy("month").agg(F.sum("tx_count").alias("tx_count")).where(F.col("tx_count") > 0)
        _write_epoch(table, results, epoch)

    run_available(latest.writeStream.foreachBatch(update).outputMode("update"), f"{work}/checkpoint")
    return _latest_epoch(spark, results, counts)


def hourly_tx_counts(
    spark: SparkSession,
    landing: str,
    work: str,
    delay_s: int = 21600,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly event-time transaction counts with a watermark, dropping lines that arrive too late.

    The watermark of delivery batch b is the greatest time seen in batches
    before b minus `delay_s`; rows of b below it are dropped and counted.  The
    greatest time so far is carried between micro-batches in an epoch-keyed
    table; accepted (hour, txid) pairs and dropped counts are appended per
    epoch, so a re-run epoch replaces its own output.
    """
    rows = tx_rows(parsed_stream(spark, landing, max_files_per_trigger)).select("txid", "time_s", "batch_id")
    marks = f"{work}/watermark"
    hours = f"{work}/hours"

    def update(batch: DataFrame, epoch: int) -> None:
        session = batch.sparkSession
        previous = _latest_epoch(session, marks, "max_time_s long", epoch).first()
        carried = previous["max_time_s"] if previous else None
        per_batch = batch.groupBy("batch_id").agg(F.max("time_s").alias("m"))
        # One row per delivery batch in this micro-batch: a bounded window.
        earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -1)
        seen = F.max("m").over(earlier)
        if carried is not None:
            seen = F.greatest(seen, F.lit(carried))
        marks_now = per_batch.select("batch_id", (seen - delay_s).alias("wm"))
        classified = batch.join(marks_now, "batch_id").withColumn(
            "kept", F.col("wm").isNull() | (F.col("time_s") >= F.col("wm"))
        )
        window = F.timestamp_seconds(F.floor(F.col("time_s") / 3600) * 3600).alias("window_start")
        out = classified.groupBy(window, "txid").agg(
            F.max(F.col("kept").cast("int")).alias("kept"),
            F.sum((~F.col("kept")).cast("int")).alias("dropped"),
        )
        _write_epoch(out, hours, epoch)
        top = batch.agg(F.max("time_s").alias("m")).first()["m"]
        known = [v for v in (carried, top) if v is not None]
        new_max = max(known) if known else None
        _write_epoch(session.createDataFrame([(new_max,)], "max_time_s long"), marks, epoch)

    run_available(rows.writeStream.foreachBatch(update).outputMode("append"), f"{work}/checkpoint")
    columns = StructType.fromDDL("window_start timestamp, txid string, kept int, dropped long")
    pairs = _read_epochs(spark, hours, columns)
    return pairs.groupBy("window_start").agg(
        F.countDistinct(F.when(F.col("kept") == 1, F.col("txid"))).alias("txs"),
        F.sum("dropped").cast("bigint").alias("dropped"),
    )


def _joined_sessions(parts: DataFrame, gap_us: int) -> DataFrame:
    """Parts of sessions (address, start_us, end_us, outputs, total_sat) put together where no more than `gap_us` lies between."""
    earlier = Window.partitionBy("address").orderBy("start_us", "end_us")
    quiet = F.col("start_us") - F.max("end_us").over(earlier.rowsBetween(Window.unboundedPreceding, -1)) > gap_us
    numbered = parts.withColumn("fresh", F.coalesce(quiet, F.lit(False)).cast("int")).withColumn(
        "session", F.sum("fresh").over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("address", "session").agg(
        F.min("start_us").alias("start_us"),
        F.max("end_us").alias("end_us"),
        F.sum("outputs").alias("outputs"),
        F.sum("total_sat").alias("total_sat"),
    ).drop("session")


def address_sessions(
    spark: SparkSession, landing: str, work: str, gap_hours: float = 6.0, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Activity sessions of each address's incoming outputs by arrival, split after `gap_hours` quiet.

    The first deliveries of a micro-batch are added up per address and arrival
    time, so a busy address has one row per delivery batch, and saved as
    sessions.  One that is still open then goes on in a later micro-batch, also
    after a stop: the saved parts of a session are joined when the result is read,
    in whatever order they arrived.
    """
    rows = vout_rows(parsed_stream(spark, landing, max_files_per_trigger)).select(
        "txid", "n", "address", "amount_sat", F.unix_micros("arrived_at").alias("arrived_us"), "batch_id", "line_id"
    )
    gap_us = int(gap_hours * 3_600_000_000)

    def sessions(new: DataFrame) -> DataFrame:
        arrivals = new.groupBy("address", F.col("arrived_us").alias("start_us")).agg(
            F.count(F.lit(1)).alias("outputs"), F.sum("amount_sat").alias("total_sat")
        )
        return _joined_sessions(arrivals.withColumn("end_us", F.col("start_us")), gap_us)

    saved = first_deliveries(rows, ["txid", "n"], ["address", "amount_sat", "arrived_us"], f"{work}/sessions", sessions)
    return _joined_sessions(saved, gap_us).select(
        "address",
        F.timestamp_micros("start_us").alias("session_start"),
        F.timestamp_micros("end_us").alias("session_end"),
        "outputs",
        F.coalesce("total_sat", F.lit(0).cast("bigint")).alias("total_sat"),
    )
