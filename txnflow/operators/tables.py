"""Tables kept as a base plus delta commits, written and read with plain Parquet.

A table folder holds one sub-folder per commit under ``commits/`` and one
marker per finished commit under ``_commits/``.  A commit becomes visible only
when its marker exists, so readers never see a half-written commit; a commit
retried after a failure writes a fresh folder and finds its marker already
there, so it is applied once.  Commit names sort in apply order.  One writer
per table is assumed.

Small numbered commits that are written together share one folder, so that the
number of files grows with the data and not with the commits.  A row shows once
its own commit is finished.  Commits that finish at one time may share a marker.

Tables that grow by many small commits are kept readable in two ways: a fold
holds all rows that matter so far, so readers start there; a dense commit holds
anew the partitions that had many small files.  Both sort right behind the
newest commit they cover.  Neither removes anything: :func:`replaced_folders`
names the folders that no reader needs any more.

On top of that: record keys for backup rows, the keyed snapshot (latest row
per key across commits), compaction into a new folder, and catalog
registration of a partitioned folder.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from txnflow.functions import fs

COMMIT_COLUMN = "_commit"
#: In a folder that several commits share, the commit of each row.
MEMBER_COLUMN = "_member"
FOLD = ".fold"
DENSE = ".dense"
#: Marks a folder that several commits share; sorts before the other two.
BATCH = ".batch"
#: Stands between the first and the last commit in the name of a marker that several share.
TO = ".to."
FILE_BYTES = 256 * 1024**2


def record_key(*cols: str) -> Column:
    """Unique record key from the message position, e.g. ``transactions/3/1715``."""
    return F.concat_ws("/", *[F.col(c).cast("string") for c in cols])


def commit_folder(table: str, name: str, attempt: str) -> str:
    """Where an attempt at commit ``name`` keeps its data; a shared attempt names its folder itself."""
    return f"{table}/commits/{COMMIT_COLUMN}={attempt if '-' in attempt else f'{name}-{attempt}'}"


def numbered(number: int) -> str:
    """The commit name of ``number``; such names sort by number."""
    return f"{number:012d}"


def stage_commit(
    spark: SparkSession,
    table: str,
    name: str,
    rows: DataFrame,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
) -> str | None:
    """Write the data of commit ``name``, which stays hidden until :func:`finish_commit`; None if it exists.

    The data goes to ``commits/_commit=<name>-<attempt>``; returns the attempt.
    """
    if "@" in name or "/" in name:
        raise ValueError(f"commit name {name!r} may not contain '@' or '/'")
    markers = fs.glob_names(spark, f"{table}/_commits/{{{name},*{TO}*}}@*")
    if any(name in _marked(marker.rpartition("@")[0]) for marker in markers):
        return None
    attempt = uuid.uuid4().hex[:8]
    writer = rows.write.mode("errorifexists").format(file_format)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(commit_folder(table, name, attempt))
    return attempt


def stage_commits(
    spark: SparkSession, table: str, rows: DataFrame, number: str, numbers: range, partition_by: list[str] | None = None
) -> str:
    """Write the data of the small commits ``numbers`` into one folder with one job; column ``number`` tells each row's commit.

    Returns the attempt, the same for all. They stay hidden until :func:`finish_commit`
    is called for each, in their order. A task writes commits that follow each other.
    """
    attempt = f"{numbered(numbers[0])}{BATCH}-{uuid.uuid4().hex[:8]}"
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    share = -(-len(numbers) // tasks)
    near = F.floor((F.col(number) - numbers[0]) / F.lit(share)).cast("int")
    placed = rows.repartitionById(tasks, near).withColumn(MEMBER_COLUMN, F.lpad(F.col(number).cast("string"), 12, "0"))
    writer = placed.drop(number).write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(commit_folder(table, "", attempt))
    return attempt


def read_staged(spark: SparkSession, table: str, attempt: str, schema: T.StructType) -> DataFrame:
    """What :func:`stage_commits` wrote, with the commit name in ``_commit``."""
    columns = T.StructType([*schema.fields, T.StructField(MEMBER_COLUMN, T.StringType())])
    return spark.read.schema(columns).parquet(commit_folder(table, "", attempt)).withColumnRenamed(MEMBER_COLUMN, COMMIT_COLUMN)


def finish_commit(
    spark: SparkSession, table: str, name: str, attempt: str, note: str = "committed", together: list | None = None
) -> bool:
    """Make a staged commit visible by its marker ``_commits/<name>@<attempt>``, which holds ``note``.

    With a list ``together`` it is only added there, until :func:`finish_together`.
    """
    if together is not None:
        together.append((name, attempt, note))
        return True
    return fs.write_text_once(spark, f"{table}/_commits/{name}@{attempt}", note)


def finish_together(spark: SparkSession, table: str, together: list[tuple[str, str, str]]) -> None:
    """Make numbered commits of one attempt, which follow each other, visible by one marker with a line for each."""
    if together:
        (first, attempt, _), (last, _, _) = together[0], together[-1]
        fs.write_text_once(spark, f"{table}/_commits/{first}{TO}{last}@{attempt}", "\n".join(note for _, _, note in together))


def _marked(name: str) -> list[str]:
    """The commits that a marker stands for."""
    first, several, last = name.partition(TO)
    return [numbered(n) for n in range(int(first), int(last) + 1)] if several else [name]


def write_commit(
    spark: SparkSession,
    table: str,
    name: str,
    rows: DataFrame,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
    note: Callable[[], str] | None = None,
) -> bool:
    """Write ``rows`` as commit ``name`` of ``table``; False when that commit already exists.

    The marker is written last, so a reader finds every finished commit and its
    folder with one listing. ``note`` gives the marker's text once the data is written.
    """
    attempt = stage_commit(spark, table, name, rows, partition_by, file_format)
    return attempt is not None and finish_commit(spark, table, name, attempt, note() if note else "committed")


def all_commits(spark: SparkSession, table: str) -> list[tuple[str, str]]:
    """(commit name, folder) of every finished commit, folds and dense commits included, in apply order."""
    out = []
    for marker in fs.list_names(spark, f"{table}/_commits"):
        name, _, attempt = marker.rpartition("@")
        if name:
            out.extend((member, commit_folder(table, member, attempt)) for member in _marked(name))
    return sorted(out)


def committed_folders(spark: SparkSession, table: str, before: str | None = None) -> list[tuple[str, str]]:
    """(commit name, folder) of the finished commits to read, in apply order: the newest fold and all behind it.

    With ``before``, as the table was before that commit.
    """
    found = [(name, folder) for name, folder in all_commits(spark, table) if before is None or name < before]
    folds = [i for i, (name, _) in enumerate(found) if name.endswith(FOLD)]
    return found[folds[-1] :] if folds else found


def read_commits(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition_by: list[str] | None = None,
    file_format: str = "parquet",
    before: str | None = None,
) -> DataFrame:
    """All rows of finished commits, with the commit name in ``_commit``; with ``before``, only of earlier commits.

    All commits are read in one scan, in which the commit and the columns of
    ``partition_by`` are folders, so filters on them skip files.
    """
    rows = _stored_rows(spark, table, schema, file_format, before)
    if rows is None:
        return spark.createDataFrame([], schema).withColumn(COMMIT_COLUMN, F.lit(None).cast("string"))
    name = F.regexp_replace(COMMIT_COLUMN, "-[0-9a-f]{8}$", "")
    if MEMBER_COLUMN in rows.columns:
        name = F.coalesce(MEMBER_COLUMN, name)
    return rows.select(*schema.fieldNames(), name.alias(COMMIT_COLUMN))


def _stored_rows(
    spark: SparkSession, table: str, schema: T.StructType, file_format: str = "parquet", before: str | None = None
) -> DataFrame | None:
    """The scan behind :func:`read_commits`, with Spark's file metadata; None for a table without commits."""
    commits = committed_folders(spark, table, before)
    if not commits:
        return None
    shared = _shared_folders(commits)
    extra = [MEMBER_COLUMN, COMMIT_COLUMN] if shared else [COMMIT_COLUMN]
    columns = T.StructType([*schema.fields, *[T.StructField(c, T.StringType()) for c in extra]])
    scan = spark.read.schema(columns).format(file_format).option("basePath", f"{table}/commits")
    rows = scan.load(list(dict.fromkeys(folder for _, folder in commits)))
    for value, (first, last) in shared.items():
        rows = rows.where((F.col(COMMIT_COLUMN) != value) | F.col(MEMBER_COLUMN).between(first, last))
    dense = _dense_partitions(spark, table, commits)
    for name in sorted(set(dense["held_by"].values())):
        values = [value for value, holder in dense["held_by"].items() if holder == name]
        older = F.col(COMMIT_COLUMN) < name
        # Such a folder also holds commits that were finished after the merge.
        for value in [value for value, (_, last) in shared.items() if value < name < last]:
            older &= (F.col(COMMIT_COLUMN) != value) | (F.col(MEMBER_COLUMN) < name)
        rows = rows.where(~(_partition_value(dense["partition"]).isin(values) & older))
    return rows


def _shared_folders(commits: list[tuple[str, str]]) -> dict[str, tuple[str, str]]:
    """The first and last of ``commits`` in every folder that several may share, by the folder's value of ``_commit``."""
    shared: dict[str, tuple[str, str]] = {}
    for name, folder in commits:
        value = folder.rpartition(f"/{COMMIT_COLUMN}=")[2]
        if f"{BATCH}-" in value:
            shared[value] = (shared.get(value, (name,))[0], name)
    return shared


def _partition_value(column: str) -> Column:
    """A partition as text; Spark keeps null and empty text in one folder."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def _dense_partitions(spark: SparkSession, table: str, commits: list[tuple[str, str]]) -> dict:
    """Which dense commit holds which partitions anew: the note of the newest one, which covers the older ones."""
    newest = [(name, folder) for name, folder in commits if name.endswith(DENSE)][-1:]
    for name, folder in newest:
        return json.loads(fs.read_text(spark, f"{table}/_commits/{name}@{folder[-8:]}"))
    return {"partition": None, "held_by": {}}


def fold_commits(spark: SparkSession, table: str, snapshot: DataFrame, partition_by: list[str] | None = None) -> bool:
    """Commit ``snapshot``, all rows that matter of the table as it is, as the place where readers start.

    False if nothing was committed since the last fold.
    """
    commits = committed_folders(spark, table)
    if not commits or commits[-1][0].endswith(FOLD):
        return False
    shaped = snapshot.hint("rebalance", *(partition_by or []))
    return write_commit(spark, table, _behind(commits, FOLD), shaped, partition_by)


def _behind(commits: list[tuple[str, str]], kind: str) -> str:
    """A name that sorts behind the newest commit and before any later one."""
    return commits[-1][0] + kind


def merge_small_files(
    spark: SparkSession,
    table: str,
    schema: T.StructType,
    partition: str,
    partition_by: list[str] | None = None,
    file_bytes: int = FILE_BYTES,
) -> list[str]:
    """Write anew, in few files, those values of ``partition`` whose new files are over twice as many as they need be.

    ``file_bytes`` is the size that a file should have; files of an earlier merge
    or fold are not new. Returns the values; all others keep their files. Tables that are also read through the catalog
    (:func:`register_table`) should be rewritten by :func:`compact` instead, as
    the catalog knows no replaced folders.
    """
    rows = _stored_rows(spark, table, schema)
    if rows is None:
        return []
    merged_before = F.col(COMMIT_COLUMN).contains(f"{DENSE}-") | F.col(COMMIT_COLUMN).contains(f"{FOLD}-")
    # Reads no stored column: the sizes come with the file listing.
    files = rows.where(~merged_before).groupBy(_partition_value(partition).alias("value"), "_metadata.file_path").agg(
        F.max("_metadata.file_size").alias("bytes")
    )
    sizes = files.groupBy("value").agg(F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
    scattered = sizes.where(F.col("files") > 2 * F.ceil(F.col("bytes") / F.lit(file_bytes)))
    values = sorted(row["value"] for row in scattered.select("value").collect())
    if not values:
        return []
    commits = committed_folders(spark, table)
    name = _behind(commits, DENSE)
    known = _dense_partitions(spark, table, commits)
    if known["partition"] not in (None, partition):
        raise ValueError(f"{table} is already merged by {known['partition']}")
    note = json.dumps({"partition": partition, "held_by": known["held_by"] | dict.fromkeys(values, name)})
    folders = partition_by or [partition]
    merged = rows.where(_partition_value(partition).isin(values)).select(*schema.fieldNames())
    write_commit(spark, table, name, merged.hint("rebalance", *folders), folders, note=lambda: note)
    return values


def replaced_folders(spark: SparkSession, table: str) -> list[str]:
    """Commit folders that the newest fold has replaced: they can go once no running job reads them."""
    needed = {folder for _, folder in committed_folders(spark, table)}
    return [folder for _, folder in all_commits(spark, table) if folder not in needed]


def read_newest_partitions(
    spark: SparkSession, table: str, schema: T.StructType, partition: str, before: str | None = None
) -> DataFrame:
    """A table whose commits rewrite whole partitions: each partition's rows as its newest commit left them."""
    rows = read_commits(spark, table, schema, [partition], before=before)
    newest = rows.groupBy(partition).agg(F.max(COMMIT_COLUMN).alias("_newest"))
    matched = (rows[partition] == newest[partition]) & (rows[COMMIT_COLUMN] == F.col("_newest"))
    # One row per partition. By hash, all rows of a partition would meet in one task.
    return rows.join(F.broadcast(newest), matched, "left_semi").drop(COMMIT_COLUMN)


def latest_per_key(rows: DataFrame, key: str, order: Column) -> DataFrame:
    """One row per key: the row with the greatest ``order`` (partially aggregated per split)."""
    cols = [c for c in rows.columns if c not in (key, COMMIT_COLUMN)]
    best = rows.groupBy(key).agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def compact(
    spark: SparkSession,
    source: DataFrame,
    target: str,
    partition_by: list[str] | None = None,
) -> None:
    """Write ``source`` (a snapshot) as the base commit of the new table ``target``, in few, large files.

    ``rebalance`` lets AQE size the output partitions; with a partition column
    the rows of one value land together, so each date gets few files.
    """
    cols = partition_by or []
    shaped = source.hint("rebalance", *cols) if cols else source.hint("rebalance")
    write_commit(spark, target, "base", shaped, partition_by)


def register_table(
    spark: SparkSession, name: str, location: str, schema: T.StructType, partition_by: list[str]
) -> None:
    """Create a catalog table over ``location`` if absent, then discover the partitions it has."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    parts = ", ".join(f"`{c}`" for c in partition_by)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet "
        f"PARTITIONED BY ({parts}) LOCATION '{location}'"
    )
    if fs.exists(spark, location):
        spark.catalog.recoverPartitions(name)
