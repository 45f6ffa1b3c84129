"""Rows whose ids are missing, or repeat with the same or another text, and tables with further columns."""

from __future__ import annotations

import random

import pytest

from txnflow.llm.jaccard_join import keep_one_of_each
from txnflow.llm.line_quality import judge_documents, keep_clean
from txnflow.llm.secret_scan import mask_secrets
from txnflow.llm.sentence_spans import remove_repeated_spans
from txnflow.llm.source_mixing import mix_sources, mixed_documents


def _prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(10**6)}" + ("." if k % 9 == 8 else "") for k in range(words))


LONG, OTHER, SHORT = _prose(1, 120), _prose(2, 60), "too short"
# The password is made up for the test.
SECRET = "password=Abcd1234efgh"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (1, LONG), (2, f"{OTHER} {LONG}"), (2, SHORT), (3, f"{SECRET} {_prose(3, 20)}"), (3, f"{_prose(4, 30)} {SECRET}"),
        (4, _prose(5, 40)), (4, _prose(5, 40)), (None, _prose(6, 50)), (None, LONG), (5, None), (6, ""),
    ]
    # The further columns carry names that the operators use themselves.
    return spark.createDataFrame(
        [(i, text, None if i == 4 else "host", 0, "x", "y", 7, "z") for i, text in rows],
        "doc_id long, text string, source string, n_chars int, key string, _id string, pass int, _source string",
    )


def _rows(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=repr)


def test_clean_rows_stay_whatever_their_id(docs):
    kept = keep_clean(docs)
    expected = [r for r in _rows(docs) if r[1] and r[1] != SHORT]
    assert _rows(kept) == expected and kept.columns == docs.columns
    assert judge_documents(docs).count() == docs.count()


def test_secrets_are_masked_in_their_own_text(docs):
    masked = mask_secrets(docs)
    assert _rows(masked) == sorted(
        ((i, text and text.replace(SECRET, "password=<secret>")) for i, text in _rows(docs)), key=repr
    )
    assert masked.columns == docs.columns


def test_one_row_stays_of_each_group_of_copies(docs):
    kept = keep_one_of_each(docs)
    expected = _rows(docs)
    expected.remove((4, _prose(5, 40)))
    expected.remove((None, LONG))
    assert _rows(kept) == expected and kept.columns == docs.columns


def test_mixture_holds_every_row_with_its_columns(docs):
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns and set(mixed.collect()) >= {r for r in docs.where("text is not null").collect()}
    assert {r["pass"] for r in mix_sources(docs).collect()} <= {0, 1}


def test_repeated_passages_of_rows_that_share_an_id(docs):
    found = _rows(remove_repeated_spans(docs))
    assert len(found) == docs.count()
    assert (1, LONG) in found and (2, SHORT) in found and (None, LONG) in found
    assert not any(text and LONG[:200] in text for i, text in found if i == 2)
