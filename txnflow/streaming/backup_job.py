"""The backup job: every good message into a table partitioned by ingestion date.

    topic (earliest) -> rounds of at most N messages, at least T apart -> decode by writer schema
        -> read as the latest version -> record key -> Parquet, ingestion_date=YYYY-MM-DD/
        -> bad messages beside them, with partition, offset and reason

A round decodes its messages once and is one commit: good rows, bad messages and
the log entry become visible together. The log also holds the positions that each
round took, so a restart goes on behind the last finished round, also if the topic
has grown meanwhile. A stored topic is read where it lies, by position.

Where many small rounds of a stored topic lie ahead, one job decodes and stages
them together in one folder. They are still committed one by one, each when its
time has come; every row tells its round, and shows once that is committed.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from datetime import datetime, timedelta, timezone
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from txnflow.functions import fs
from txnflow.operators import tables
from txnflow.operators.counts import rank_in_chunks
from txnflow.operators.messages import decode_messages, read_as
from txnflow.operators.registry import SubjectSchemas
from txnflow.operators.tables import record_key
from txnflow.sources.topic_log import next_offsets

ROUND_LIMIT = 1_000
INTERVAL_SECONDS = 300
#: So many coming rounds are staged by one job. Each job reads the topic, so their number must not grow with it.
STAGED_AHEAD = 100_000
#: Larger rounds are staged alone, as one task writes each of those that are staged together.
SMALL_ROUND = 100_000

BACKUP_SCHEMA = T.StructType(
    [
        T.StructField("record_key", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("user_id", T.IntegerType()),
        T.StructField("transaction_timestamp_millis", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("currency", T.StringType()),
        T.StructField("counterpart_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("ingestion_date", T.StringType()),
    ]
)
QUARANTINE_COLUMNS = ("partition", "offset", "problem", "error", "value")
#: What a commit holds: backup rows, and messages set aside with their reason and bytes.
STORED_SCHEMA = T.StructType(
    [
        *BACKUP_SCHEMA.fields,
        T.StructField("problem", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("set_aside", T.BooleanType()),
    ]
)
PARTITIONS = ["set_aside", "ingestion_date"]
LOG_SCHEMA = "round long, started_at timestamp, messages long, saved long, set_aside long, next_offsets map<string, long>"


class SystemClock:
    """The real time; waiting takes it."""

    waits = True

    def now(self) -> datetime:
        return datetime.now(timezone.utc)

    def wait_until(self, moment: datetime) -> None:
        time.sleep(max(0.0, (moment - self.now()).total_seconds()))


class WaitingClock:
    """A clock that moves only while somebody waits, for replays that need not take real time."""

    waits = False

    def __init__(self, start: datetime):
        self._now = start

    def now(self) -> datetime:
        return self._now

    def wait_until(self, moment: datetime) -> None:
        self._now = max(self._now, moment)


def decoded_for_backup(messages: DataFrame, schemas: SubjectSchemas) -> DataFrame:
    """All messages as stored: good ones as the latest version with a record key, others with reason and bytes."""
    decoded = decode_messages(messages, schemas, ("topic", "partition", "offset"), keep_value=True)
    bad = F.col("problem").isNotNull()
    rows = decoded.select(
        F.when(~bad, record_key("topic", "partition", "offset")).alias("record_key"),
        "partition",
        "offset",
        *read_as(decoded, schemas),
        "problem",
        "error",
        F.when(bad, F.col("value")).alias("value"),
        bad.alias("set_aside"),
    )
    return rows.select(*STORED_SCHEMA.names)


def positions_in_rounds(topic: DataFrame, limit: int) -> Iterator[list[tuple[int, int, int]]]:
    """The positions of each round as (partition, first offset, last offset), in order.

    Every round has ``limit`` messages, the last one what is left. Offsets may have gaps.
    """
    placed = topic.select("partition", "offset")
    ranked = rank_in_chunks(placed, "partition", ["offset"], F.shiftright("offset", 16), out="place")
    sizes = placed.groupBy("partition").agg(F.count("*").alias("size"))
    # One row per topic partition.
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    bases = sizes.select("partition", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("base"))
    number = F.floor((F.col("base") + F.col("place") - 1) / F.lit(limit))
    ranges = (
        ranked.join(F.broadcast(bases), "partition")
        .groupBy(number.alias("round"), "partition")
        .agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
        .groupBy("round")
        .agg(F.sort_array(F.collect_list(F.struct("partition", "first", "last"))).alias("ranges"))
        .orderBy("round")
    )
    for row in ranges.toLocalIterator():
        yield [(r["partition"], r["first"], r["last"]) for r in row["ranges"]]


def _within(ranges: list[tuple[int, int, int]]) -> Column:
    parts = [(F.col("partition") == p) & F.col("offset").between(first, last) for p, first, last in ranges]
    return reduce(lambda a, b: a | b, parts)


def _with_rounds(rows: DataFrame, planned: list[list[tuple[int, int, int]]], first: int) -> DataFrame:
    """The ``rows`` (by partition and offset) that fall into ``planned``, which begin with round ``first``, with their ``round``."""
    places = sorted((partition, low, high, number) for number, ranges in enumerate(planned, first) for partition, low, high in ranges)
    # Copies of a message on both sides of a border belong to the later round.
    ends = [min(a[2], b[1] - 1) if a[0] == b[0] else a[2] for a, b in zip(places, places[1:])] + [places[-1][2]]
    ranges = [(partition, low, end, number) for (partition, low, _, number), end in zip(places, ends) if low <= end]
    # Blocks as long as the mean range, so that there are few of them even where offsets have wide gaps.
    bits = (sum(end - low + 1 for _, low, end, _ in ranges) // len(ranges)).bit_length()
    found = rows.sparkSession.createDataFrame(ranges, "in_partition int, low long, high long, round long").withColumn(
        "block", F.explode(F.sequence(F.shiftright("low", bits), F.shiftright("high", bits)))
    )
    here = (F.col("partition") == F.col("in_partition")) & (F.shiftright("offset", bits) == F.col("block"))
    # A few rows per round, whose positions the caller holds anyway.
    return rows.join(F.broadcast(found), here & F.col("offset").between(F.col("low"), F.col("high"))).select(*rows.columns, "round")


class BackupRounds:
    """Commits rounds of messages to ``table``, no sooner than ``interval`` seconds after each other.

    Also a ``foreachBatch`` function, for topics that Spark streams itself.
    """

    def __init__(self, table: str, schemas: SubjectSchemas, interval: float = INTERVAL_SECONDS, clock=None):
        self.table, self.schemas = table, schemas
        self.interval, self.clock = timedelta(seconds=interval), clock or SystemClock()
        self._last_start: datetime | None = None

    def __call__(self, messages: DataFrame, batch_id: int | None = None, ends: dict[int, int] | None = None) -> None:
        """Commit one round; ``ends`` are the next offsets behind it, if the caller knows them."""
        spark = messages.sparkSession
        done = self._done(spark)
        number = len(done) + 1 if batch_id is None else batch_id + 1
        name = tables.numbered(number)
        if name in done:
            return
        started = self._start()
        seen = Observation()
        if ends is None:
            ends = {r["partition"]: r["next"] for r in next_offsets(messages).collect()}
        if not ends:
            return
        rows = decoded_for_backup(messages, self.schemas).observe(
            seen, F.count(F.lit(1)).alias("messages"), F.count_if("set_aside").alias("set_aside")
        )

        def entry() -> str:
            return _log_entry(number, started, seen.get["messages"], seen.get["set_aside"], ends)

        tables.write_commit(spark, self.table, name, rows, partition_by=PARTITIONS, note=entry)

    def next_number(self, spark: SparkSession) -> int:
        return len(self._done(spark)) + 1

    def commit_planned(self, topic: DataFrame, planned: list[list[tuple[int, int, int]]], first: int) -> None:
        """Commit rounds ``first`` and following of a stored topic, given the positions of each; one job stages them all."""
        spark = topic.sparkSession
        rows = decoded_for_backup(topic.where(_within(_joined(planned))), self.schemas)
        placed = _with_rounds(rows, planned, first)
        numbers = range(first, first + len(planned))
        attempt = tables.stage_commits(spark, self.table, placed, "round", numbers, PARTITIONS)
        written = tables.read_staged(spark, self.table, attempt, STORED_SCHEMA).groupBy(tables.COMMIT_COLUMN)
        counts = {r[0]: r for r in written.agg(F.count("*").alias("messages"), F.count_if("set_aside").alias("bad")).collect()}
        # Where no time passes between rounds, their log entries are written together.
        together = None if self.clock.waits else []
        try:
            for number, ranges in zip(numbers, planned):
                name = tables.numbered(number)
                entry = _log_entry(number, self._start(), counts[name]["messages"], counts[name]["bad"], _ends(ranges))
                tables.finish_commit(spark, self.table, name, attempt, entry, together)
        finally:
            tables.finish_together(spark, self.table, together or [])

    def _done(self, spark: SparkSession) -> list[str]:
        """The names of the committed rounds; the first call also finds when the last one started."""
        done = [name for name, _ in tables.all_commits(spark, self.table) if not name.endswith((tables.DENSE, tables.FOLD))]
        if self._last_start is None and done:
            last = read_backup_log(spark, self.table).agg(F.max(F.unix_micros("started_at"))).first()[0]
            self._last_start = datetime.fromtimestamp(last / 1e6, timezone.utc)
        return done

    def _start(self) -> datetime:
        """Wait until the next round may start; returns its start."""
        if self._last_start is not None:
            self.clock.wait_until(self._last_start + self.interval)
        self._last_start = self.clock.now()
        return self._last_start


def _log_entry(number: int, started: datetime, messages: int, set_aside: int, ends: dict[int, int]) -> str:
    return json.dumps(
        {
            "round": number,
            "started_at": started.isoformat(),
            "messages": messages,
            "saved": messages - set_aside,
            "set_aside": set_aside,
            "next_offsets": {str(p): offset for p, offset in sorted(ends.items())},
        }
    )


def _ends(ranges: list[tuple[int, int, int]]) -> dict[int, int]:
    return {partition: last + 1 for partition, _, last in ranges}


def _joined(planned: list[list[tuple[int, int, int]]]) -> list[tuple[int, int, int]]:
    """One range per partition for rounds that follow each other."""
    whole: dict[int, tuple[int, int]] = {}
    for partition, first, last in (positions for ranges in planned for positions in ranges):
        low, high = whole.get(partition, (first, last))
        whole[partition] = (min(low, first), max(high, last))
    return [(partition, *ends) for partition, ends in whole.items()]


def back_up(rounds: BackupRounds, topic: DataFrame, limit: int = ROUND_LIMIT, stop_after: int | None = None) -> None:
    """Back up all messages of a stored topic that no earlier round took; with ``stop_after`` only so many rounds."""
    log = read_backup_log(topic.sparkSession, rounds.table).select(F.explode("next_offsets").alias("partition", "next"))
    taken = log.groupBy(F.col("partition").cast("int").alias("partition")).agg(F.max("next").alias("next"))
    rest = topic.join(F.broadcast(taken), "partition", "left").where("next is null or offset >= next")
    if stop_after and limit * stop_after <= SMALL_ROUND:
        # Rounds follow this order, so the others need not be planned.
        rest = rest.select("partition", "offset").orderBy("partition", "offset").limit(limit * stop_after)
    ahead = islice(positions_in_rounds(rest, limit), stop_after)
    number = rounds.next_number(topic.sparkSession)
    together = STAGED_AHEAD if limit <= SMALL_ROUND else 1
    while planned := list(islice(ahead, together)):
        if len(planned) > 1:
            rounds.commit_planned(topic, planned, number)
        else:
            rounds(topic.where(_within(planned[0])), ends=_ends(planned[0]))
        number += len(planned)


def start_continuous_backup(
    topic_stream: DataFrame, rounds: BackupRounds, checkpoint: str, interval: str = f"{INTERVAL_SECONDS} seconds"
) -> StreamingQuery:
    """Keep backing up the messages of a stream until stopped; the source limits the size of a round."""
    writer = topic_stream.writeStream.foreachBatch(rounds).option("checkpointLocation", checkpoint)
    return writer.trigger(processingTime=interval).start()


def read_backup_log(spark: SparkSession, table: str) -> DataFrame:
    """One row per committed round: when it started, what it took, saved and set aside, and where it ended."""
    if not fs.exists(spark, f"{table}/_commits"):
        return spark.createDataFrame([], LOG_SCHEMA)
    # Merges of small files leave markers there too; they are no rounds.
    return spark.read.schema(LOG_SCHEMA).json(f"{table}/_commits").where("round is not null")


def partition_text(name: str) -> Column:
    """A text partition column that is never null: Spark reads the folder of empty text back as null."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def read_backup(spark: SparkSession, table: str) -> DataFrame:
    """The backup table; ``ingestion_date`` stays text (partition values are not parsed)."""
    stored = tables.read_commits(spark, table, STORED_SCHEMA, PARTITIONS)
    rows = stored.where("set_aside is null or not set_aside").select(*BACKUP_SCHEMA.names)
    return rows.withColumn("ingestion_date", partition_text("ingestion_date"))


def merge_small_dates(spark: SparkSession, table: str, file_bytes: int = tables.FILE_BYTES) -> list[str]:
    """Write anew the ingestion dates that many rounds left in small files; returns them. The other dates stay as they are."""
    return tables.merge_small_files(spark, table, STORED_SCHEMA, "ingestion_date", PARTITIONS, file_bytes)


def read_quarantine(spark: SparkSession, table: str) -> DataFrame:
    """Messages that the backup set aside, with the reason."""
    return tables.read_commits(spark, table, STORED_SCHEMA, PARTITIONS).where("set_aside").select(*QUARANTINE_COLUMNS)
