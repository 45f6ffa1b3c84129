"""Personal data by patterns, and by the contexts in which known entities stand.

Fixed patterns find e-mail addresses, IP addresses, card and phone numbers.
They are the seeds: the words around them are contexts, for example "call me
at _". Spark scores the graph of contexts and instances in rounds. A context is
trusted if most of the distinct instances in it are known, an instance if
trusted contexts hold it. Identifiers of unknown form in trusted contexts are
added to the spans, also those written in groups, such as national phone and
account numbers.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnflow.llm.staging import staged
from txnflow.session import ensure_on_workers

KINDS = ("email", "ip", "card", "phone")
DISCOVERED = "found"
#: Rounds in which trust spreads between contexts and instances.
ROUNDS = 3
#: A context needs so many distinct known instances, and this share of all its instances.
MIN_KNOWN = 5
MIN_CONTEXT_SCORE = 0.6
MIN_INSTANCE_SCORE = 0.6

_MAILBOX = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_MAIL_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# An address can only begin where its run of digits does.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_IP_START = re.compile(r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CLUE = re.compile(r"[0-9@]")
_WORD = re.compile(r"[^ \t-\r]+")
#: A word is an identifier if it has five digits or more, or an @ inside.
_IDENTIFIER = re.compile(r"(?:[^0-9]*[0-9]){5}|.+@.+")
#: So is a run of short groups with digits; capitals may stand between them, or at either end behind a hyphen.
_GROUP = r"(?=[A-Za-z]{0,5}[0-9])[A-Za-z0-9]{1,6}(?![A-Za-z0-9])"
_GROUPS = re.compile(
    rf"(?<![^\s(\[{{<\"':#])\(?(?:[A-Z]{{1,4}}-)?{_GROUP}(?:[ ()-]{{1,3}}(?:[A-Z]{{1,4}}[ -])?{_GROUP})*(?:-[A-Z]{{1,4}})?"
    r"(?=[.,;:!?()\[\]{}<>\"'*#$%&|]*(?:\s|$))"
)
#: Letters and digits that a run has at least.
_LEAST_IN_GROUPS = 4
_TRIM = ".,;:!?()[]{}<>\"'*#$%&|"

_SCAN_SCHEMA = (
    "doc_id long, spans array<struct<kind: int, start: int, end: int>>, "
    "mentions array<struct<known: boolean, start: int, end: int, instance: string, contexts: array<string>>>"
)


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(map(int, reversed(digits))):
        total += digit if i % 2 == 0 else (2 * digit - 9 if digit > 4 else 2 * digit)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """(start, end) of e-mail addresses, found from each @ outwards, so that long runs are read once."""
    done, at = 0, text.find("@")
    while at >= 0:
        before = text[done:at]
        start = done + len(before.rstrip(_MAILBOX))
        domain = _MAIL_DOMAIN.match(text, at + 1) if start < at else None
        done = at + 1
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", done)


def seed_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind number, start, end) of all pattern matches, by kind and then start; offsets in code points."""
    if not _CLUE.search(text):
        return []
    spans = []
    spans += [(0, start, end) for start, end in _emails(text)]
    if _IP_START.search(text):
        spans += [(1, m.start(), m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) <= 3 for p in m[0].split("."))]
    for match in _CARD.finditer(text):
        digits = re.sub("[ -]", "", match[0])
        if 16 <= len(digits) <= 19 and _luhn(digits):
            spans.append((2, match.start(), match.end()))
    if "+" in text:
        spans += [(3, m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= sum(map(str.isdigit, m[0])) <= 15]
    return spans


def _contexts(text: str, start: int, end: int) -> list[str]:
    """The two words before a span, and the word on either side of it."""
    before = [w.strip(_TRIM).lower() for w in _WORD.findall(text[max(0, start - 80) : start])]
    after = [w.strip(_TRIM).lower() for w in _WORD.findall(text[end : end + 40])]
    before, after = [w for w in before if w], [w for w in after if w]
    found = [" ".join(before[-2:]) + " _"] if len(before) > 1 else []
    return found + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


def _merged(places: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The places in order, overlapping ones as one."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(places):
        if merged and start < merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _grouped(text: str, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of short groups outside the covered places, which are in order and apart."""
    pieces, at = [], 0
    for start, end in covered:
        pieces += [text[at:start], "\0" * (end - start)]
        at = end
    runs = []
    for match in _GROUPS.finditer("".join(pieces) + text[at:]):
        if sum(map(str.isalnum, match[0])) >= _LEAST_IN_GROUPS:
            # A bracket around the whole run isn't part of it.
            runs.append((match.start() + (match[0][0] == "(" and ")" not in match[0]), match.end()))
    return runs


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = None
    for batch in batches:
        ids, all_spans, all_mentions = batch.column(0), [], []
        for text in batch.column(1).to_pylist():
            spans = seed_spans(text) if text else []
            mentions = [(True, start, end) for _, start, end in spans]
            if text and _CLUE.search(text):
                covered = _merged([(start, end) for _, start, end in spans])
                runs = _grouped(text, covered)
                mentions += [(False, start, end) for start, end in runs]
                covered = _merged(covered + runs)
                ends = [end for _, end in covered]
                for match in _WORD.finditer(text):
                    word = match[0].strip(_TRIM)
                    if _IDENTIFIER.match(word):
                        start = match.start() + match[0].index(word)
                        after = bisect_right(ends, start)
                        if after == len(covered) or covered[after][0] >= start + len(word):
                            mentions.append((False, start, start + len(word)))
            all_spans.append([{"kind": k, "start": a, "end": b} for k, a, b in spans])
            all_mentions.append(
                [
                    {"known": known, "start": a, "end": b, "instance": text[a:b], "contexts": _contexts(text, a, b)}
                    for known, a, b in mentions
                ]
            )
        if schema is None:
            span = pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())])
            mention = pa.struct(
                [("known", pa.bool_()), ("start", pa.int32()), ("end", pa.int32()), ("instance", pa.string()), ("contexts", pa.list_(pa.string()))]
            )
            schema = pa.list_(span), pa.list_(mention)
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array(all_spans, schema[0]), pa.array(all_mentions, schema[1])],
            names=["doc_id", "spans", "mentions"],
        )


def _trusted_contexts(links: DataFrame) -> DataFrame:
    """Contexts with their score after all rounds, from distinct (context, instance, known) rows."""
    trusted = None
    for _ in range(ROUNDS):
        if trusted is not None:
            reached = (
                links.join(trusted, "context")
                .groupBy("instance")
                .agg((1 - F.exp(F.sum(F.log(1.0001 - F.col("score"))))).alias("belief"))
                .where(F.col("belief") >= MIN_INSTANCE_SCORE)
                .select("instance", F.lit(True).alias("reached"))
            )
            current = links.join(reached, "instance", "left").withColumn(
                "known", F.col("known") | F.coalesce("reached", F.lit(False))
            )
        else:
            current = links
        trusted = (
            current.groupBy("context")
            .agg(F.count_if("known").alias("known"), F.count("*").alias("all"))
            .where(F.col("known") >= MIN_KNOWN)
            .select("context", (F.col("known") / (F.col("all") + 1)).alias("score"))
            .where(F.col("score") >= MIN_CONTEXT_SCORE)
        )
    return trusted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every whole text.

    Takes ``doc_id`` and ``text``; returns one row per input row with
    ``doc_id``, ``seeds`` (pattern matches) and ``found`` (identifiers in
    trusted contexts). A span has ``kind``, ``start`` and ``end`` (code points,
    end exclusive); seeds are sorted by kind, then start.

    A null text counts as empty. Repeated texts count once in every score,
    since only distinct instances of a context count.
    """
    ensure_on_workers(docs.sparkSession)
    scanned = staged(
        docs.select(F.col("doc_id").cast("long"), "text")
        .mapInArrow(_scan, _SCAN_SCHEMA)
        .withColumn("row", F.monotonically_increasing_id()),
        "personal-data",
    )
    mentions = scanned.select("row", F.inline("mentions"))
    links = staged(
        mentions.select("instance", "known", F.explode("contexts").alias("context"))
        .groupBy("context", "instance")
        .agg(F.bool_or("known").alias("known")),
        "context-links",
    )
    found = (
        mentions.where("not known")
        .select("row", "start", "end", F.explode("contexts").alias("context"))
        .join(_trusted_contexts(links), "context")
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("places"))
    )
    names = F.array(*[F.lit(kind) for kind in KINDS])
    return scanned.join(found, "row", "left").select(
        "doc_id",
        F.transform("spans", lambda s: F.struct(names[s.kind].alias("kind"), s.start, s.end)).alias("seeds"),
        F.transform(
            F.coalesce("places", F.array().cast("array<struct<start: int, end: int>>")),
            lambda s: F.struct(F.lit(DISCOVERED).alias("kind"), s.start, s.end),
        ).alias("found"),
    )


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts and places of personal data in every document, see :func:`find_personal_data`."""

    def count(kind: str) -> Column:
        return F.size(F.filter("seeds", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(docs).select(
        "doc_id",
        *[count(kind) for kind in KINDS],
        F.sha2(_written(F.col("seeds")), 256).alias("base_sha256"),
        _written(F.concat("seeds", "found")).alias("spans"),
    )
