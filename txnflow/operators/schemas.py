"""Registry inspection as DataFrame jobs: flatten schemas into fields, check compatibility."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

# Avro promotions allowed when a newer version reads data of the previous one.
WIDENINGS = (
    ("int", "long"),
    ("int", "float"),
    ("int", "double"),
    ("long", "float"),
    ("long", "double"),
    ("float", "double"),
)


def schema_fields(registry: DataFrame) -> DataFrame:
    """One row per field of each registered record schema, in declared order.

    ``field_type`` is the type as written when it is a plain name, else its
    compact JSON text; ``default_json`` is the compact JSON of the default, or
    null when the field has none.
    """
    raw = registry.dropDuplicates(["subject", "version"]).select(
        "subject",
        "version",
        F.from_json("schema_json", "struct<type:string, fields:array<struct<name:string, type:string, default:string>>>").alias("s"),
        F.try_parse_json("schema_json").alias("v"),
    )
    records = raw.filter(F.col("s.type") == "record")
    exploded = records.select(
        "subject",
        "version",
        F.posexplode(F.arrays_zip(F.col("s.fields").alias("f"), F.variant_get("v", "$.fields", "array<variant>").alias("fv"))).alias("pos", "z"),
    )
    has_default = F.variant_get(F.col("z.fv"), "$.default", "variant").isNotNull()
    default_kind = F.schema_of_variant(F.variant_get(F.col("z.fv"), "$.default", "variant"))
    default_text = (
        F.when(~has_default, F.lit(None).cast("string"))
        .when(default_kind == "STRING", F.to_json(F.variant_get(F.col("z.fv"), "$.default", "variant")))
        .when(default_kind == "VOID", F.lit("null"))
        .otherwise(F.col("z.f.default"))
    )
    return exploded.select(
        "subject",
        "version",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.f.name").alias("field_name"),
        F.col("z.f.type").alias("field_type"),
        default_text.alias("default_json"),
    )


def schema_compatibility(registry: DataFrame) -> DataFrame:
    """For every version above 1: can it read data written with the previous version of its subject?"""
    fields = schema_fields(registry)
    versions = registry.select("subject", "version").distinct()
    w = Window.partitionBy("subject").orderBy("version")
    pairs = versions.select("subject", "version", F.lag("version").over(w).alias("previous")).filter(
        F.col("version") > 1
    )
    cur = fields.alias("c")
    prev = fields.select(
        "subject",
        F.col("version").alias("previous"),
        F.col("field_name"),
        F.col("field_type").alias("previous_type"),
    )
    widen = F.lit(False)
    for src, dst in WIDENINGS:
        widen = widen | ((F.col("previous_type") == src) & (F.col("field_type") == dst))
    per_field = (
        pairs.join(cur, ["subject", "version"])
        .join(prev, ["subject", "previous", "field_name"], "left")
        .select(
            "subject",
            "version",
            (
                F.col("default_json").isNotNull()
                | (F.col("previous_type") == F.col("field_type"))
                | widen
            ).alias("ok"),
        )
    )
    checked = per_field.groupBy("subject", "version").agg(F.bool_and(F.coalesce("ok", F.lit(False))).alias("compatible"))
    return pairs.join(checked, ["subject", "version"], "left").select(
        "subject", F.col("version").cast("int").alias("version"), 
        # A subject's first registered version has no earlier data to read.
        (F.col("previous").isNull() | F.coalesce("compatible", F.lit(True))).alias("compatible"),
    
    )
