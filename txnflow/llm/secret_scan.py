"""Secret scan with corpus-wide ownership of every candidate, in DataFrame expressions only.

Patterns find credentials in each text. Every candidate value is hashed and
counted by the distinct repositories and owners that hold it. A value that many
repositories of many owners hold is a copied example from a manual. Any other
value may be live, also where a few owners hold copies of it or one owner holds
it everywhere. Long opaque strings that no pattern names become secrets only if
they are owner-specific and don't stand throughout the owner's repositories, as
the strings of a template do.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.row_keys import content_key, same_row
from txnflow.llm.staging import staged


@dataclass(frozen=True)
class SecretKind:
    """A pattern, the group that holds the secret value, and the value's least length."""

    name: str
    pattern: str
    group: int
    least: int


#: Kinds in the order in which spans at one place are listed.
KINDS = (
    SecretKind(
        "assign",
        "(?:(?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        1,
        8,
    ),
    SecretKind("access", "AKIA[A-Z0-9]{12,}", 0, 16),
    SecretKind("hex", "[0-9a-f]{32,}", 0, 32),
)
#: Unnamed strings of so many characters that mix both cases and digits.
OPAQUE = SecretKind("opaque", "[A-Za-z0-9+/_-]{24,}", 0, 24)
#: An opaque string that more owners than this hold is not owner-specific.
MAX_OWNERS = 2
#: A copied example has so many owners and repositories, or half of all where there are few, ...
EXAMPLE_OWNERS = 10
EXAMPLE_REPOSITORIES = 20
#: ... but never fewer of either than this.
LEAST_HOLDERS = 4
#: An opaque string of a template stands in this share of an owner's repositories, and in so many at least.
TEMPLATE_SHARE = 0.01
TEMPLATE_REPOSITORIES = 20

_SPAN = "struct<start: int, end: int, kind: string, place: int, value: string>"
_REPLACEMENT = "<secret>"
#: Spans of a text are added up and replaced in portions of so many, so that work doesn't grow with their square.
_PORTION_SPANS = 128


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _portions(items: Column, size: int) -> Column:
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(size))
    return F.transform(starts, lambda start: F.slice(items, start, F.lit(size)))


def _matches(text: Column, kind: SecretKind, place: int) -> Column:
    """Spans of all leftmost, non-overlapping matches, in code points.

    The pieces between matches and the matches themselves give the offsets.
    """
    pattern = F.lit(kind.pattern)
    found = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(kind.group)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPAN}>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        start = state.at + F.char_length(piece.gap)
        end = start + F.coalesce(F.char_length(piece.match), F.lit(0))
        span = F.struct(
            start.alias("start"), end.alias("end"), F.lit(kind.name).alias("kind"), F.lit(place).alias("place"), piece.value.alias("value")
        )
        return F.struct(
            end.alias("at"),
            F.when(F.char_length(piece.value) >= kind.least, F.concat(state.spans, F.array(span)))
            .otherwise(state.spans)
            .alias("spans"),
        )

    def placed(portions: Column) -> Column:
        """Spans of all portions, moved by what lies before each."""
        lengths = F.transform(portions, lambda p: p.at)
        starts = F.aggregate(lengths, F.array(F.lit(0)), lambda sums, n: F.concat(sums, F.array(F.element_at(sums, -1) + n)))

        def moved(portion: Column, before: Column) -> Column:
            return F.transform(
                portion.spans,
                lambda s: F.struct(
                    (s.start + before).alias("start"), (s.end + before).alias("end"), s.kind.alias("kind"), s.place.alias("place"), s.value.alias("value")
                ),
            )

        pairs = F.arrays_zip(portions.alias("portion"), F.slice(starts, F.lit(1), F.size(portions)).alias("before"))
        return F.flatten(F.transform(pairs, lambda p: moved(p.portion, p.before)))

    portions = _bound(found, lambda all: F.transform(_portions(all, _PORTION_SPANS), lambda part: F.aggregate(part, empty, step)))
    return F.when(text.rlike(kind.pattern), _bound(portions, placed)).otherwise(F.array().cast(f"array<{_SPAN}>"))


def _is_mixed(span: Column) -> Column:
    return span.value.rlike("[0-9]") & span.value.rlike("[A-Z]") & span.value.rlike("[a-z]")


def _written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas, in order of start, then kind."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s.start, s.place, s.end, s.kind)))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _holders(candidates: DataFrame, repositories: DataFrame, max_owners: int) -> DataFrame:
    """Candidates that may be live, and whether each is owner-specific.

    Takes distinct (candidate, owner, repository) and (owner, repository) rows.
    """
    owners = repositories.groupBy("owner").agg(F.count("*").alias("all"))
    template = F.greatest(F.lit(TEMPLATE_REPOSITORIES), F.col("all") * TEMPLATE_SHARE)

    def enough(usual: int, total: Column) -> Column:
        return F.greatest(F.lit(LEAST_HOLDERS), F.least(F.lit(usual), total / 2))

    limits = owners.agg(
        enough(EXAMPLE_OWNERS, F.count("*")).alias("many_owners"),
        enough(EXAMPLE_REPOSITORIES, F.sum("all")).alias("many_repositories"),
    )
    copied = (F.col("owners") >= F.col("many_owners")) & (F.col("repositories") >= F.col("many_repositories"))
    return (
        candidates.groupBy("candidate", "owner")
        .agg(F.count("*").alias("held"))
        .join(owners, "owner")
        .groupBy("candidate")
        .agg(
            F.count("*").alias("owners"),
            F.sum("held").alias("repositories"),
            F.bool_or(F.col("held") >= template).alias("in_template"),
        )
        .crossJoin(F.broadcast(limits))
        .where(~copied)
        .select("candidate", ((F.col("owners") <= max_owners) & ~F.col("in_template")).alias("specific"))
    )


def scan_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", max_owners: int = MAX_OWNERS
) -> DataFrame:
    """All secrets of every text, told apart by who holds them.

    Takes ``doc_id``, ``text`` and the columns named by ``repository`` and
    ``owner``. Returns one row per input row with ``doc_id``,
    ``base`` and ``added`` (spans found by :data:`KINDS`, and owner-specific
    opaque strings, held by at most ``max_owners``), ``live`` (all of them but
    copied examples) and ``key`` (a hash of the text). A
    span has ``start``, ``end`` (code points, end exclusive), ``kind`` and ``value``.

    A null text counts as empty. A null owner or repository counts as one of
    its own. Repeated rows add nothing to the counts; each keeps its result row.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    scanned = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        content_key("text").alias("key"),
        F.coalesce(F.col(repository).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner).cast("string"), F.lit("")).alias("owner"),
        F.concat(*[_matches(text, kind, place) for place, kind in enumerate(KINDS)]).alias("base"),
        F.filter(_matches(text, OPAQUE, len(KINDS)), _is_mixed).alias("opaque"),
    )
    scanned = staged(scanned, "secret-candidates")
    spans = scanned.select("row", "repository", "owner", F.explode(F.concat("base", "opaque")).alias("span"))
    spans = spans.withColumn("candidate", F.xxhash64("span.value"))
    held = _holders(
        spans.select("candidate", "owner", "repository").distinct(),
        scanned.select("owner", "repository").distinct(),
        max_owners,
    )
    is_base = F.col("span.kind") != OPAQUE.name
    judged = (
        spans.join(held, "candidate")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(is_base, F.col("span"))).alias("live"),
            F.sort_array(F.collect_list(F.when(~is_base & F.col("specific"), F.col("span")))).alias("specific"),
        )
    )

    def is_new(span: Column) -> Column:
        return ~F.exists("base", lambda b: (b.start < span.end) & (span.start < b.end))

    none = F.array().cast(f"array<{_SPAN}>")
    return (
        scanned.join(judged, "row", "left")
        .withColumn("added", F.coalesce(F.filter("specific", is_new), none))
        .select("doc_id", "base", "added", F.sort_array(F.concat(F.coalesce("live", none), "added")).alias("live"), "key")
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Counts and places of the secrets of every document, see :func:`scan_secrets`."""

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(docs).select(
        "doc_id",
        *[count(kind.name) for kind in KINDS],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.concat("base", "added")).alias("spans"),
        F.size("live").cast("long").alias("n_live"),
    )


def _masked(text: Column, spans: Column) -> Column:
    """The text with all spans replaced, overlapping ones as one; spans are in order."""

    def joined(groups: Column) -> Column:
        ends = F.transform(groups, lambda g: F.array_max(F.transform(g, lambda s: s.end)))
        # How far the spans of earlier groups reach.
        reach = F.aggregate(ends, F.array(F.lit(0)), lambda done, end: F.concat(done, F.array(F.greatest(F.element_at(done, -1), end))))

        def mask(group: Column, index: Column) -> Column:
            begin = F.when(index == 0, 0).otherwise(group[0].start)
            following = F.try_element_at(groups, index + 2)
            length = F.coalesce(following[0].start, F.char_length(text)) - begin
            return _bound(F.substring(text, begin + 1, length), lambda part: replaced(part, group, begin, reach[index] - begin))

        return F.array_join(F.transform(groups, mask), "")

    def replaced(part: Column, group: Column, begin: Column, covered: Column) -> Column:
        def step(state: Column, span: Column) -> Column:
            start = span.start - begin
            before = F.substring(part, state.at + 1, start - state.at)
            return F.struct(
                F.greatest(state.at, span.end - begin).alias("at"),
                F.when(start >= state.at, F.concat(state.out, before, F.lit(_REPLACEMENT))).otherwise(state.out).alias("out"),
            )

        nothing = F.struct(F.greatest(covered, F.lit(0)).alias("at"), F.lit("").alias("out"))
        return F.aggregate(group, nothing, step, lambda state: F.concat(state.out, F.substring(part, state.at + 1, F.char_length(part))))

    return _bound(_portions(spans, _PORTION_SPANS), joined)


def mask_secrets(docs: DataFrame) -> DataFrame:
    """The documents with every secret value that may be live replaced; copied examples stay.

    Keeps the columns of ``docs``; ``n_chars``, where present, follows the text.
    """
    live = (
        scan_secrets(docs)
        .where(F.size("live") > 0)
        .groupBy(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
        .agg(F.first("live").alias("_live"))
    )
    ordered = F.array_sort(
        F.transform(live["_live"], lambda s: F.struct((s.end - F.char_length(s.value)).alias("start"), s.end.alias("end")))
    )
    text = docs["text"]
    masked = _bound(ordered, lambda spans: _masked(text, spans))
    names = docs.columns
    masked = F.when(live["_live"].isNull(), text).otherwise(masked).alias("text")
    result = docs.join(live, same_row(docs, live, "text"), "left").select(
        *[masked if c == "text" else docs[c] for c in names]
    )
    if "n_chars" in names:
        result = result.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return result
