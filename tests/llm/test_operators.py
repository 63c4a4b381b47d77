"""Corpus operators on small rows built here, against brute-force answers.

All texts are made up for these tests. They include null, empty, repeated and long ones.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from trellis.llm import decontaminate, embedding_dedup, language_model, line_dedup, quality, repeated_passages, sentencepiece_bpe, sharding, simhash, url_filter
from trellis.llm.workspace import Workspace

SCHEMA = "doc_id long, text string, lang string, score double, keep int"
_RNG = np.random.default_rng(3)
_WORDS = ["the", "and", *["".join(_RNG.choice(list("abcdefgh"), 5)) for _ in range(60)]]


def _prose(words: int) -> str:
    return " ".join(_RNG.choice(_WORDS, words))


SHARED = "A line that several documents share"
LONG = _prose(4000)
TEXTS = [
    None, "", "one", _prose(90) + "\n" + SHARED, SHARED.upper() + " \n" + _prose(60), _prose(50) + "\n  " + SHARED + "\n" + SHARED,
    LONG, LONG, LONG[:9000] + " changed " + LONG[9000:], "short\nshort\nshort", _prose(70), "\u00e9\u00df \U0001f389\t\u65e5\u672c " * 12, "", None,
]
ROWS = [(i, t, None, None, 1) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module", params=["rows", "none"])
def docs(request, spark):
    """The rows above, with columns whose names the operators also use, and an empty table."""
    return spark.createDataFrame(ROWS if request.param == "rows" else [], SCHEMA)


def _texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def _words(text):
    return re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))


def test_lines_stay_in_the_largest_document(docs):
    texts, where = _texts(docs), {}
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))
    for i, text in texts.items():
        for line in text.split("\n"):
            where.setdefault(key(line), set()).add(i)
    want = {i: "\n".join(x for x in t.split("\n") if len(key(x)) < 20 or len(where[key(x)]) < 3 or i == max(where[key(x)])) for i, t in texts.items()}
    marked = line_dedup.with_bitmaps(docs, line_dedup.keep_bitmaps(docs), "__keep")
    got = marked.select("doc_id", line_dedup.cleaned(F.col("text"), F.col("__keep")).alias("done")).collect()
    assert {r.doc_id: r.done.text for r in got} == want


def test_simhash_groups_are_those_of_all_pairs(spark, docs):
    texts = _texts(docs)
    prints = {}
    for i, text in texts.items():
        w = _words(text)
        hashes = [xxhash.xxh64_intdigest(" ".join(w[k : k + 3]).encode(), 42) for k in range(max(1, len(w) - 2))] if w else []
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = simhash.near_copies(docs, Workspace(spark, "test")).collect()
    assert {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in got} == {i: (prints[i], group[i]) for i in texts}
    assert {r.doc_id for r in simhash.without_copies(docs, Workspace(spark, "test")).collect()} == set(group.values())


def test_near_copies_replace_each_other_only_within_their_group(spark):
    a, b, c, d, e = (_prose(80) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (5, c), (5, d), (5, d), (7, c), (None, c), (3, e), (5, e)]
    got = simhash.without_copies(spark.createDataFrame(rows, "doc_id long, text string"), Workspace(spark, "test")).collect()
    assert Counter(map(tuple, got)) == Counter([(None, a), (None, b), (5, c), (5, d), (3, e)])


def test_every_pair_within_the_radius_shares_a_bucket():
    masks = simhash.covering_masks(3)
    for _ in range(2000):
        change = np.bitwise_or.reduce(np.uint64(1) << _RNG.choice(64, 3, replace=False).astype(np.uint64))
        assert ((masks & change) == 0).any()


def test_repeated_passages_go_from_larger_documents(spark, docs):
    data = {i: t.encode() for i, t in _texts(docs).items()}
    first, want = {}, {}
    for i in sorted(data):
        for k in range(len(data[i]) - 49):
            first.setdefault(data[i][k : k + 50], i)
    for i, text in data.items():
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 49):
            if first[text[k : k + 50]] < i:
                gone[k : k + 50] = True
        want[i] = np.frombuffer(text, np.uint8)[~gone].tobytes()
    got = repeated_passages.without_repeats(docs, Workspace(spark, "test"), block=20_000).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == want


def test_the_last_pass_over_passages_does_not_search_for_shared_pieces_again(spark, docs):
    """Each block's places were found by the pass before, so only its texts and that pass's answers are read."""
    read = {path.rsplit("/", 2)[-2] for path in repeated_passages.without_repeats(docs, Workspace(spark, "test")).inputFiles()}
    assert read == {"blocks", "strings"}


def test_language_model_scores_are_those_of_the_formula(spark, docs):
    texts = {i: ["<start>", *_words(t), "<end>"] for i, t in _texts(docs).items()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in texts}
    one = Counter(w for i, x in texts.items() if not held[i] for w in x)
    two = Counter(p for i, x in texts.items() if not held[i] for p in zip(x, x[1:]))
    tokens = sum(n for w, n in one.items() if w != "<start>")
    parts = tokens + len(one)
    for row in language_model.scores(docs, Workspace(spark, "test"), weight=20.0, block=5000).collect():
        x = texts[row.doc_id]
        want = sum(math.log10((two[h, w] + 20 * (one[w] + 1) / parts) / (one[h] + 20)) for h, w in zip(x, x[1:]))
        assert (row.held_out, row.n_tokens, row.train_tokens) == (held[row.doc_id], len(x) - 1, tokens)
        assert math.isclose(row.score, want, rel_tol=1e-9)


def test_trigram_scores_back_off_through_both_shorter_contexts(spark, docs):
    texts = {i: ("<start>", *_words(t), "<end>") for i, t in _texts(docs).items()}
    learned = [x for i, x in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2]
    seen = Counter(x[k : k + n] for x in learned for n in (1, 2, 3) for k in range(len(x) - n + 1))
    tokens = sum(len(x) - 1 for x in learned)
    parts = tokens + len({w for x in learned for w in x[1:]}) + 1

    def chance(gram):
        if len(gram) == 1:
            return (seen[gram] + 1) / parts
        return (seen[gram] + 20 * chance(gram[1:])) / (seen[gram[:-1]] + 20)

    for row in language_model.scores(docs, Workspace(spark, "test"), order=3, weight=20.0, block=5000).collect():
        x = texts[row.doc_id]
        assert math.isclose(row.score, sum(math.log10(chance(x[max(0, k - 2) : k + 1])) for k in range(1, len(x))), rel_tol=1e-9)


def test_shards_hold_near_equal_bytes_without_gaps(spark, docs):
    many = docs.withColumn("n", F.explode(F.sequence(F.lit(0), F.lit(49)))).withColumn("doc_id", F.col("doc_id") * 50 + F.col("n"))
    rows = sharding.sharded(many, Workspace(spark, "test"), 4).toPandas()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    if len(rows):
        filled = rows.groupby("shard")["size"].sum()
        assert len(rows) == len(ROWS) * 50 and filled.max() < 1.02 * filled.min()


def test_shards_even_out_around_a_text_larger_than_a_shard(spark):
    rows = [(i, "x" * 84) for i in range(4000)] + [(5000, "y" * 300_000), (5001, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("text", F.concat(F.col("doc_id").cast("string"), "text"))
    found = sharding.sharded(docs, Workspace(spark, "test"), 8).toPandas()
    want = {i: len(f"{i}{text}".encode()) + 16 if text else 16 for i, text in rows}
    crc = {i: zlib.crc32(f"{i}{text}".encode() if text else b"") for i, text in rows}
    assert dict(zip(found.doc_id, found["size"])) == want and dict(zip(found.doc_id, found.text_crc32)) == crc
    filled = found.groupby("shard")["size"].sum().sort_values()
    assert filled.iloc[-1] < 301_000 and filled.iloc[-2] < 1.02 * filled.iloc[0]


def test_a_stored_slot_map_is_edited(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), F.col("id"))
    texts = docs.withColumn("text", F.concat("text", F.col("id").cast("string")))
    before, after = Workspace(spark, "test"), Workspace(spark, "test")
    first = sharding.sharded(texts, before, 10).select("doc_id", "shard", "map_version").toPandas().set_index("doc_id")
    stored = spark.read.parquet(f"{before.root}/map-1")
    second = sharding.sharded(texts.where("id < 19000"), after, 10, slot_map=stored).select("doc_id", "shard", "map_version").toPandas().set_index("doc_id")
    moved = (first.shard.reindex(second.index) != second.shard).mean()
    assert set(first.map_version) == {1} and set(second.map_version) == {2} and moved < 0.05


def test_rebalancing_moves_few_slots():
    loads = _RNG.integers(90, 110, 4096).astype(float)
    owners = sharding.rebalance(np.arange(4096) % 40, loads, 40)
    loads[0] += 5000
    assert 0 < (sharding.rebalance(owners.copy(), loads, 40) != owners).sum() < 200


def test_benchmark_items_are_found_whole(spark, docs):
    item, other = _prose(40), _prose(40)
    benchmark = spark.createDataFrame([(1, item), (2, other), (3, None), (4, ""), (1, item)], "item_id long, text string")
    leak = spark.createDataFrame([(100, _prose(300) + " " + item.upper() + "\n" + _prose(30), None, None, 1)], SCHEMA)
    found = decontaminate.leaked_items(docs.unionByName(leak), benchmark).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(100, 1)]
    assert {r.doc_id for r in decontaminate.without_leaks(docs.unionByName(leak), benchmark).collect()} == set(_texts(docs))
    assert decontaminate.leaked_items(docs, benchmark.limit(0)).count() == 0


def _found(items, text):
    """Numbers of the items that one text holds."""
    indexes = decontaminate.build([decontaminate.item_of(i, x) for i, x in enumerate(items)])
    return [x[0] for x in decontaminate.leaks([text], indexes, 0.6, 0.6, 0.6)[0]]


@pytest.mark.parametrize(
    ("item", "text"),
    [
        # Made up for the test: items copied whole, with noise attached to their last word.
        (
            "The heatou ononat to to the anor shheed eronnten onnt thin ndonsh, of. Is the was that of.",
            "THE HEATOU ONONAT TO TO THE ANOR SHHEED ERONNTEN ONNT THIN NDONSH, OF. IS THE WAS THAT OF.!! THOUBLEWH!! TO!! THE!! ON!! INWH.",
        ),
        (
            "Le trepament la auxelle r\u00e9 le la, \u00e7 du tionon tioneauier, tre\u00e7pa \u00e8le. Oichan aiment anelle leeau r\u00e9\u00e8re.",
            "the&&& ntly,### Le trepament la auxelle r\u00e9 le la, \u00e7 du tionon tioneauier, tre\u00e7pa \u00e8le. Oichan aiment anelle leeau r\u00e9\u00e8re.&&& haor***",
        ),
        (
            "Die. Ber enachver als lichgete erachein \u00df\u00fc schau. Keitein schge tzkeit bech erauung.\nErpfsch in ieungber keitau chbeheit\u00e4.",
            "le.\n\u00c8r\u00e9%%% Die. Ber enachver als lichgete erachein \u00df\u00fc schau. Keitein schge tzkeit bech erauung.\nErpfsch in ieungber keitau chbeheit\u00e4.%%% eauenre%%%",
        ),
    ],
)
def test_marks_at_word_edges_hide_no_benchmark_item(item, text):
    assert _found([item], text) == [0]


@pytest.mark.parametrize("size", [8, 11, 16, 19, 40])
def test_one_changed_word_hides_no_benchmark_item(size):
    item = [f"w{i}" for i in range(size)]
    for i in range(size):
        for instead in (["other"], [], [item[i], "other"]):
            assert _found([" ".join(item)], " ".join(["before", *item[:i], *instead, *item[i + 1 :], "after"])) == [0]
    assert _found([" ".join(item)], " ".join(item[::-1])) == []


def test_short_benchmark_items_are_found_word_for_word():
    items = ["Who wrote Emma?", "wrote", "Who wrote", "", "?!", "2 + 2 =", "wrote Emma in"]
    assert _found(items, "So: who wrote 'Emma'?") == [0, 1, 2]
    assert _found(items, "who never wrote, Emma") == [1]
    assert _found(items, "Is 2 + 2 = 4? Is 2 - 2 = 0?") == [5]
    indexes = decontaminate.build([decontaminate.item_of(7, "who wrote")])
    assert decontaminate.leaks(["and who", "wrote", None, "who wrote"], indexes, 0.6, 0.6, 0.6) == [[], [], [], [(7, 1.0, 1.0, 1.0)]]


@pytest.mark.parametrize(
    ("item", "other"),
    [
        ("\u5bcc\u58eb\u5c71\u306e\u9ad8\u3055\u306f\uff1f", "\u5bcc\u58eb\u5c71\u306e\u5f62"),
        ("\u4e2d\u56fd\u6700\u957f\u7684\u6cb3\u6d41\u662f\u54ea\u4e00\u6761\uff1f\u957f\u6c5f\u3002", "\u4e2d\u56fd\u7684\u5c71"),
        ("\u0e40\u0e21\u0e37\u0e2d\u0e07\u0e2b\u0e25\u0e27\u0e07\u0e02\u0e2d\u0e07\u0e44\u0e17\u0e22", "\u0e40\u0e21\u0e37\u0e2d\u0e07\u0e44\u0e17\u0e22"),
    ],
)
def test_benchmark_items_without_spaces_are_found_inside_sentences(item, other):
    assert _found([item], other * 3 + item + other) == [0]
    assert _found([item], other * 3) == []


def test_wand_retrieves_every_item_above_the_threshold():
    items = [decontaminate.item_of(i, " ".join(_RNG.choice(_WORDS, 14))) for i in range(300)]
    index = decontaminate.build(items)[0]
    for _ in range(40):
        terms = sorted({index.terms[w] for w in _RNG.choice(_WORDS, 25).astype("S") if w in index.terms})
        scores = Counter()
        for t in terms:
            for number, impact in zip(index.numbers[t], index.impacts[t]):
                scores[number] += impact
        assert {n for n, _ in index.search(terms, 0.5)} == {n for n, s in scores.items() if s >= 0.5}


def test_piece_ids_equal_the_library_and_decode_to_the_text(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = sentencepiece_bpe.load(file), sentencepiece.SentencePieceProcessor(model_file=file)
    texts = _texts(docs)
    rows = sentencepiece_bpe.pieces(docs, vocabulary, 5000).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id]) and row.n_ids == len(row.ids) and row.decoded == texts[row.doc_id]
    column = docs.select("doc_id", sentencepiece_bpe.encoded(F.col("text"), vocabulary).alias("ids"))
    assert {r.doc_id: r.ids for r in column.collect()} == {r.doc_id: r.ids for r in rows}


def test_long_words_get_the_ids_of_the_library():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    vocabulary, library = sentencepiece_bpe.load(file), sentencepiece.SentencePieceProcessor(model_file=file)
    letters = lambda alphabet, size: "".join(_RNG.choice(list(alphabet), size))
    texts = [letters("abcdefghijklmnopqrstuvwxyz", n) for n in (63, 64, 65, 127, 128, 129, 4000)] + [letters("ACGT", 9000), "a" * 5000, "=" * 300, "ab" * 700, "the" * 500]
    texts += ["".join(map(chr, _RNG.integers(0x4E00, 0x5200, 3000))), "\U0001f389" * 200, "x " + "a" * 200 + " " + "a" * 200, "internationalization" * 30]
    assert [x.tolist() for x in sentencepiece_bpe.encode(texts, vocabulary)] == [library.encode(x) for x in texts]


def test_vectors_link_as_in_brute_force(spark):
    centers = _RNG.normal(size=(30, 16))
    vectors = [(i, (centers[i % 30] + _RNG.normal(size=16) * 0.25).tolist()) for i in range(400)]
    odd = [(400, None), (401, [0.0] * 16), (402, [float("nan")] * 16), (403, [None] * 16), (404, [1.0]), (405, [])]
    table = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    unit = np.array([v for _, v in vectors])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    near = unit @ unit.T >= 0.9
    group = np.arange(400)
    for _ in range(400):
        group = np.where(near, group[None, :], 400).min(axis=1)
    want = {i: (int(near[i].sum()) - 1, int(group[i])) for i in range(400)} | {i: (0, i) for i, _ in odd}
    got = embedding_dedup.near_vectors(table, Workspace(spark, "test"), block=150).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in got} == want
    assert embedding_dedup.near_vectors(table.limit(0), Workspace(spark, "test")).count() == 0


def test_url_rules_fit_hosts_and_subdomains(spark):
    rules = [url_filter.Rule("com", "/", "allow"), url_filter.Rule("example.com", "/en/", "block"), url_filter.Rule("a" * 90 + ".net", "/*/x", "block")]
    want = {
        "http://WWW.Example.com/en/1?x": "example.com/en/", "http://example.com/de/": "com/", "http://notexample.com/en/": "com/", "http://example.com": None,
        "http://b.org/a.com/en/": None, "no scheme": None, "": None, None: None, "http://" + "a" * 90 + ".net/q/x1": "a" * 90 + ".net/*/x",
    }
    urls = spark.createDataFrame([(u,) for u in want], "url string")
    judged = urls.select("url", url_filter.matched_rule(url_filter.host_of(F.col("url")), url_filter.path_of(F.col("url")), rules).alias("judged"))
    assert {r.url: r.judged.rule for r in judged.collect()} == want


def test_quality_is_learned_and_held_out_labels_agree(spark):
    rows = [(i, _prose(40) if i % 3 else _prose(40).upper().replace(" ", "!! ")) for i in range(600)]
    docs = spark.createDataFrame([*rows, (None, None), (9000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(9000, None)], "doc_id long, quality int")
    model = quality.learn(docs, labels, Workspace(spark, "test"))
    scored = docs.select("doc_id", quality.score_column(F.col("text"), model).alias("score")).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id is not None and r.doc_id < 600 and zlib.crc32(str(r.doc_id).encode()) % 5 == 0]
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held]) > 0.97
    nothing = quality.learn(docs, labels.limit(0), Workspace(spark, "test"))
    assert docs.where(quality.score_column(F.col("text"), nothing) < 0.3).count() == 0
