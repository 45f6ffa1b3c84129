"""Schema registry contents as a small lookup on the driver.

The registry table holds one row per (subject, version).  It grows with
registered schemas, never with data volume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F

from txnflow.functions.avro_codec import RecordSpec

DEFAULT_SUBJECT = "transactions-value"


@dataclass(frozen=True)
class SchemaVersion:
    version: int
    schema_id: int
    schema_json: str
    spec: RecordSpec


@dataclass(frozen=True)
class SubjectSchemas:
    """All versions of one subject, ordered by version."""

    subject: str
    versions: tuple[SchemaVersion, ...]

    @classmethod
    def from_table(cls, registry: DataFrame, subject: str = DEFAULT_SUBJECT) -> "SubjectSchemas":
        rows = (
            registry.filter(F.col("subject") == subject)
            .select("version", "schema_id", "schema_json")
            .dropDuplicates(["version"])
            .collect()
        )
        if not rows:
            raise ValueError(f"subject {subject} has no registered schema")
        versions = tuple(
            SchemaVersion(int(r.version), int(r.schema_id), r.schema_json, RecordSpec.parse(r.schema_json))
            for r in sorted(rows, key=lambda r: r.version)
        )
        return cls(subject, versions)

    @property
    def latest(self) -> SchemaVersion:
        return self.versions[-1]

    def version(self, number: int) -> SchemaVersion:
        for v in self.versions:
            if v.version == number:
                return v
        raise KeyError(f"{self.subject} has no version {number}")

    @property
    def by_id(self) -> dict[int, RecordSpec]:
        return {v.schema_id: v.spec for v in self.versions}

    @property
    def ids(self) -> list[int]:
        return [v.schema_id for v in self.versions]
