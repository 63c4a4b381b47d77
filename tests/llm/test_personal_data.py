"""Personal data in made-up texts: strict rules against plain expressions, and added spans.

All addresses and numbers are invented for these tests.
"""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from trellis.llm import personal_data
from trellis.llm.queries import personal_data_spans
from trellis.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, spans int, kind string"


def _digits(match: str) -> list[int]:
    return [int(c) for c in match if c.isdigit()]


def _card(match: str) -> bool:
    backwards = _digits(match)[::-1]
    total = sum(backwards[0::2]) + sum(sum(divmod(2 * d, 10)) for d in backwards[1::2])
    return 16 <= len(backwards) <= 19 and total % 10 == 0


RULES = [
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: max(map(int, match.split("."))) < 256),
    (r"[0-9]([\x20-]?[0-9])+", _card),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 8 <= len(_digits(match)) <= 15),
]
TEXTS = [
    None,
    "",
    "a@b.c_d@e.f and x..y@z.w. Or @none.org, me@home, %+-@a-b.c-d.e..f@g.h",
    "1.2.3.4.5.6.7.8 and 256.1.1.1, 001.002.003.0255, 12.34.56, 9.9.9.9.",
    "4111 1111 1111 1111, 4111-1111-1111-1111-1, 4111111111111111 2, 4111111111111112, 5 4111 11111111-1111",
    "+1 (463) 555-9403, +1463, +(1) 555 9403, +12345678901234567, +49.30.555.94-03)",
    "\U0001f389 éß me@home.org 日本+1 463 555 9403日",
    "9" * 20_000 + " " + "a" * 30_000 + "@ +1" + "." * 10_000 + "2 " + "1.2." * 3_000 + "me@home" + ".org" * 3_000,
]


def test_strict_rules_find_what_plain_expressions_find(spark):
    docs = spark.createDataFrame([(i % 6, text, 1, None) for i, text in enumerate(TEXTS)] * 2, SCHEMA)
    found = personal_data.personal_spans(docs, Workspace(spark, "test")).collect()
    want = [(i % 6, [(k, m.start(), m.end()) for k, (rule, holds) in enumerate(RULES) for m in re.finditer(rule, text or "") if holds(m[0])]) for i, text in enumerate(TEXTS)] * 2
    assert sorted((r.doc_id, [tuple(x)[:3] for x in r.spans if x.base]) for r in found) == sorted(want)
    assert personal_data.personal_spans(docs.limit(0), Workspace(spark, "test")).count() == 0


@pytest.fixture(scope="module")
def corpus(spark):
    """Many phone numbers, some other numbers, and one phone number without its plus."""
    phones = [(i, f"Call +1 (463) 555-{9000 + i} now.") for i in range(300)]
    others = [(1000 + i, f"Order {10**11 + i * 7919} of 2021-03-{10 + i % 20} 12:30") for i in range(300)]
    return spark.createDataFrame([*phones, *others, (5000, "Call 1 (463) 555-7777 now."), (5001, "Card 4111 1111 1111 1112, ip 300.200.100.400.")], "doc_id long, text string")


def test_candidates_that_look_like_confirmed_ones_are_added(spark, corpus):
    found = {r.doc_id: r.spans for r in personal_data.personal_spans(corpus, Workspace(spark, "test")).collect()}
    assert [tuple(x) for x in found[5000]] == [(3, 5, 21, False)]
    assert found[5001] == [] and not any(found[i] for i in range(1000, 1300))
    assert all([tuple(x) for x in found[i]] == [(3, 5, 22, True)] for i in range(300))


def test_rare_confirmed_spans_among_many_candidates_are_learned_from(spark):
    """Twenty phone numbers among 400,000 other numbers (all made up) set a threshold for phones."""
    number = F.when(F.col("row") % 20_000 == 7, "+1 (463) 555-9403").otherwise("100000000000")
    confirmed = (F.col("row") % 20_000 == 7).cast("int").alias("label")
    rows = spark.range(400_000).withColumnRenamed("id", "row").select(
        "row", F.lit(3).alias("kind"), F.lit(False).alias("strict"), F.lit(0).alias("start"), number.alias("match"), F.lit("Call ").alias("last"), F.lit(" now").alias("after"), confirmed
    )
    model = personal_data.learn(rows, Workspace(spark, "test"))
    assert set(model.thresholds) == {3}


def test_redaction_replaces_spans_and_joins_overlapping_ones(spark):
    docs = spark.createDataFrame([(1, "é ip 1.2.3.4, +1.2.3.4.5678 and me@home.org"), (2, None), (3, "none")], "doc_id long, text string")
    found = personal_data.personal_spans(docs, Workspace(spark, "test"))
    rows = docs.join(found, "doc_id").select("doc_id", personal_data.redacted(F.col("text"), F.col("spans")).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {1: "é ip <ip>, <phone> and <email>", 2: None, 3: "none"}


def test_the_query_lists_spans_by_kind(spark, tmp_path):
    spark.createDataFrame([(1, "me@home.org 1.2.3.4 you@home.org"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert tuple(rows[1])[1:5] == (2, 1, 0, 0) and rows[1].spans == "email:0:11,email:20:32,ip:12:19"
    assert tuple(rows[2])[1:] == (0, 0, 0, 0, "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855", "")
