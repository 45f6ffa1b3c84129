"""Small file-system operations on any Hadoop-supported path, run on the Spark driver.

Jobs use these for commit markers and for giving output files their final
names; data itself is always written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def list_files(spark: SparkSession, path: str, recursive: bool = True) -> list[str]:
    """Paths of data files under ``path`` (names starting with ``_`` or ``.`` are skipped)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    it = fs.listFiles(p, recursive)
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        rel = st.getPath().toString()
        if name.startswith("_") or name.startswith("."):
            continue
        if any(part.startswith("_") for part in rel[len(p.toString()) :].split("/")[:-1] if part):
            continue
        out.append(rel)
    return sorted(out)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly inside ``path``, sorted."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    # One call for all paths: folders of markers grow long.
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(fs.listStatus(p))
    listed = jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)[1:-1]
    folder = f",{fs.makeQualified(p).toString()}/"
    return sorted(f",{listed}".split(folder)[1:])


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the paths matching a glob pattern (empty when nothing matches)."""
    fs, p, _ = _fs(spark, pattern)
    found = fs.globStatus(p)
    return sorted(st.getPath().getName() for st in found) if found is not None else []


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; returns False (and moves nothing) when ``dst`` already exists."""
    fs, s, jvm = _fs(spark, src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    if fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def write_text_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small marker file unless it exists; True when this call created it."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        return False
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    return True


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a new file with ``data`` (fails if it exists)."""
    fs, p, _ = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(data))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created in the same run (e.g. an emptied staging folder)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
