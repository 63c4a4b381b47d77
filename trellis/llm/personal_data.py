"""Personal data in texts: strict rules, and boosted trees for what the rules miss.

Strict rules find e-mail addresses, IP addresses, payment cards and phone numbers; what they
find always counts. Wide generators propose more spans, which may overlap: numbers without a
country code, cards with other separators, addresses written to fool a rule. Boosted trees learn
from the corpus itself how confirmed spans look, by their format and the text around them but
not by the mark that the strict rule goes by. A candidate is added if, among held-out ones of
its kind with at least its score, enough are confirmed. What a strict rule looked at and
refused, such as a number with a wrong check sum, is never added.

All work on texts and candidates is in built-in Spark functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trellis.llm.workspace import Workspace

_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the check sum of payment cards."""
    backwards = F.reverse(_digits(match))
    places = F.sequence(F.lit(1), F.greatest(F.length(backwards), F.lit(1)))
    digit = lambda i: F.substring(backwards, i, F.lit(1)).cast("int")
    doubled = lambda i: digit(i) * 2 - F.when(digit(i) > 4, 9).otherwise(0)
    return F.aggregate(places, F.lit(0), lambda total, i: total + F.when(i % 2 == 0, doubled(i)).otherwise(digit(i))) % 10 == 0


@dataclass(frozen=True)
class Kind:
    """How one kind of personal data is found.

    Patterns start only where a longer match could not, and take runs whole, so that one pass
    is enough and long runs of digits or letters cost no more than others.
    """

    name: str
    needs: str
    strict: str
    holds: Callable[[Column], Column]
    wide: str


KINDS = (
    Kind(
        "email",
        "@|(?i:[(\\[] ?at ?[)\\]])",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++(?:@| ?(?i:[(\[] ?at ?[)\]]) ?)[A-Za-z0-9-]++(?:(?:\.| ?(?i:[(\[] ?dot ?[)\]]) ?)[A-Za-z0-9-]++)++",
    ),
    Kind(
        "ip",
        "[0-9]",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        lambda match: match.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}\z"),
        r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\]| \. ?|,)[0-9]{1,3}){3}(?![0-9])",
    ),
    Kind(
        "card",
        "[0-9]",
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?+[0-9]){15,18}+(?![ -]?[0-9])",
        _luhn,
        r"(?<![0-9])[0-9](?:[ .-]{0,2}[0-9]){11,18}(?![0-9])",
    ),
    Kind(
        "phone",
        "[0-9]",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: F.length(_digits(match)).between(8, 15),
        r"(?<![0-9A-Za-z])[(+]?[0-9](?:[ ().-]{0,2}[0-9]){6,14}(?![0-9A-Za-z])",
    ),
)


def _name(kind: Column) -> Column:
    return F.element_at(F.array(*[F.lit(k.name) for k in KINDS]), kind + 1)


def proposed(docs: DataFrame) -> DataFrame:
    """What every rule and generator finds in each text, with the text around it.

    One row per match: ``row`` (a number per document), ``doc_id``, ``kind``, ``strict``,
    ``place`` among the rule's matches, ``match``, and of the text before it ``gap`` (its
    length), ``first`` and ``last`` (its ends). Each rule's last row has no match but the rest
    of the text. A document without matches has one row without a kind.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rules = [(i, strict, kind.needs, kind.strict if strict else kind.wide) for i, kind in enumerate(KINDS) for strict in (True, False)]
    none = F.array().cast("array<string>")
    found = texts.select("*", *[F.when(F.col("text").rlike(needs), F.regexp_extract_all("text", F.lit(rule), F.lit(0))).otherwise(none).alias(f"found{n}") for n, (_, _, needs, rule) in enumerate(rules)])
    by_rule = F.array(
        *[
            F.struct(
                F.lit(kind).alias("kind"), F.lit(strict).alias("strict"), F.col(f"found{n}").alias("found"), F.when(F.size(f"found{n}") > 0, F.split("text", rule, -1)).alias("gaps")
            )
            for n, (kind, strict, _, rule) in enumerate(rules)
        ]
    )
    hits = found.select("row", "doc_id", F.explode_outer(F.filter(by_rule, lambda rule: F.size(rule["found"]) > 0)).alias("rule"))
    around = F.transform("rule.gaps", lambda gap: F.struct(F.length(gap).alias("gap"), F.substring(gap, 1, 12).alias("first"), F.substring(gap, -24, 24).alias("last")))
    listed = hits.select("row", "doc_id", "rule.kind", "rule.strict", F.posexplode_outer(F.arrays_zip(around.alias("around"), F.col("rule.found").alias("match"))).alias("place", "hit"))
    return listed.select("row", "doc_id", "kind", "strict", "place", "hit.around.*", "hit.match")


def _located(hits: DataFrame) -> DataFrame:
    """Matches with ``start`` and ``stop`` in characters and the text ``after`` them.

    ``base`` marks what a strict rule confirms; on candidates, ``label`` says whether one did
    so for the same span, and ``refused`` whether one turned it down.
    """
    order = Window.partitionBy("row", "kind", "strict").orderBy("place")
    length = F.coalesce(F.length("match"), F.lit(0))
    spans = hits.withColumns({"stop": F.sum(F.col("gap") + length).over(order), "after": F.lead("first").over(order)}).where("match is not null")
    holds = F.lit(False)
    for i, kind in enumerate(KINDS):
        holds = F.when(F.col("kind") == i, kind.holds(F.col("match"))).otherwise(holds)
    spans = spans.withColumns({"start": F.col("stop") - length, "base": F.when(F.col("strict"), holds).otherwise(False)})
    span, own = Window.partitionBy("row", "start", "stop"), Window.partitionBy("row", "start", "stop", "kind")
    refused = F.col("strict") & ~F.col("base")
    told = {"label": F.max(F.col("base").cast("int")).over(own), "refused": F.max(refused).over(span)}
    return spans.withColumns(told).where("base or not strict")


def _features() -> dict[str, Column]:
    """Format and context of a candidate, without the marks that strict rules go by."""
    plain = F.regexp_replace(F.regexp_replace("match", r"(?i) ?[(\[] ?at ?[)\]] ?", "@"), r"(?i) ?[(\[] ?(?:dot|\.) ?[)\]] ?", ".")
    plain = F.regexp_replace(plain, r"^\+", "")
    groups = F.regexp_extract_all(plain, F.lit("[0-9]+"), F.lit(0))
    sizes = F.transform(groups, F.length)
    features = {f"is_{kind.name}": F.col("kind") == i for i, kind in enumerate(KINDS)} | {
        "length": F.length(plain),
        "digits": F.length(_digits(plain)),
        "groups": F.size(groups),
        "first_group": F.coalesce(F.get(sizes, 0), F.lit(0)),
        "last_group": F.coalesce(F.try_element_at(sizes, F.lit(-1)), F.lit(0)),
        "longest_group": F.coalesce(F.array_max(sizes), F.lit(0)),
        "leading_digit": F.coalesce(F.substring(_digits(plain), 1, 1).try_cast("int"), F.lit(-1)),
        "top_domain": F.length(F.regexp_extract(plain, r"\.([A-Za-z]+)$", 1)),
        "joined_before": F.col("last").rlike(r"[^ \t\r\n]\z"),
        "joined_after": F.coalesce(F.col("after"), F.lit("")).rlike("^[^ \\t\\r\\n.,;:!?]"),
        "assigned": F.col("last").rlike("[=:#/] ?[\"']?\\z"),
        "word_before": F.length(F.regexp_extract("last", r"([^ \t\r\n]*)[ \t\r\n]*\z", 1)),
        "digits_near": F.length(_digits(F.concat("last", F.coalesce("after", F.lit(""))))),
    }
    return {name: value.cast("double") for name, value in features.items()}


@dataclass(frozen=True)
class SpanModel:
    """Boosted trees, and per kind the score from which candidates are added (none: never)."""

    trees: GBTClassificationModel | None
    thresholds: dict[int, float]

    def score(self, candidates: DataFrame) -> DataFrame:
        """``candidates`` with the ``score`` that the trees give them."""
        if self.trees is None:
            return candidates.withColumn("score", F.lit(0.0))
        features = _features()
        rows = candidates.withColumns({f"__{name}": value for name, value in features.items()})
        rows = VectorAssembler(inputCols=[f"__{name}" for name in features], outputCol="features").transform(rows)
        scored = self.trees.transform(rows)
        return scored.select(*candidates.columns, vector_to_array("probability")[1].alias("score"))


def learn(spans: DataFrame, workspace: Workspace, confirmed: float = 0.9, trees: int = 8) -> SpanModel:
    """Learn from all wide candidates which ones look like confirmed spans.

    Candidates with the same features are counted together, and the trees weigh them by that
    count, so what is learned from grows with the variety of candidates, not with their number.
    A fifth of the documents is held out: all its candidates set each kind's threshold, the
    lowest score from which on at least the share ``confirmed`` of them is confirmed. Without
    both confirmed and other candidates nothing is added.
    """
    features = _features()
    held = F.pmod(F.xxhash64(F.lit("held"), "row"), F.lit(5)) == 0
    wide = spans.where("not strict").select("kind", "label", held.alias("held"), *[value.alias(f"__{name}") for name, value in features.items()])
    rows = workspace.save(wide.groupBy(*wide.columns).agg(F.count("*").alias("alike")), "labelled")
    seen = rows.where("not held")
    if seen.select("label").distinct().count() < 2:
        return SpanModel(None, {})
    assembler = VectorAssembler(inputCols=[f"__{name}" for name in features], outputCol="features")
    # With this many bins, lengths and counts are split at every value that occurs.
    fitted = GBTClassifier(labelCol="label", weightCol="alike", maxBins=1024, maxIter=trees, maxDepth=3, seed=7).fit(assembler.transform(seen))
    scored = fitted.transform(assembler.transform(rows.where("held"))).select("kind", "label", "alike", F.floor(vector_to_array("probability")[1] * 50).alias("step"))
    thresholds, counts = {}, {}
    for kind, step, n, right in sorted(scored.groupBy("kind", "step").agg(F.sum("alike"), F.sum(F.col("label") * F.col("alike"))).collect(), key=lambda r: -r[1]):
        all_, good = counts.get(kind, (0, 0))
        counts[kind] = all_ + n, good + right
        if good + right >= confirmed * (all_ + n):
            thresholds[kind] = step / 50
    return SpanModel(fitted, thresholds)


def _selected(spans: DataFrame, thresholds: dict[int, float]) -> DataFrame:
    """Confirmed spans, and of every group of overlapping others the one with the best score."""
    enough = F.lit(False)
    for kind, least in thresholds.items():
        enough |= (F.col("kind") == kind) & (F.col("score") >= least)
    some = spans.where(F.col("base") | (~F.col("strict") & (F.col("label") == 0) & ~F.col("refused") & enough))
    by_start = Window.partitionBy("row").orderBy("start", "stop", "kind")
    reached = F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    apart = some.withColumn("__new", F.coalesce((F.col("start") >= reached).cast("int"), F.lit(1)))
    groups = apart.withColumn("__group", F.sum("__new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    rank = F.struct("base", "score", F.col("stop") - F.col("start"), -F.col("kind"), -F.col("start"))
    return groups.withColumn("__best", F.max(rank).over(Window.partitionBy("row", "__group"))).where(F.col("base") | (rank == F.col("__best")))


def personal_spans(docs: DataFrame, workspace: Workspace) -> DataFrame:
    """``doc_id`` and the ``spans`` of personal data in its text, one row per document.

    A span has ``kind`` (its place in ``KINDS``), ``start``, ``stop`` (in characters, exclusive)
    and ``base`` (found by a strict rule), ordered by kind and start. Strict rules' spans all
    stay, even where kinds overlap; added ones overlap no other. Null and empty texts have
    none. Repeated rows count one by one; other columns are left out.
    """
    hits = workspace.save(proposed(docs), "hits")
    spans = workspace.save(_located(hits.where("kind is not null").repartition("row")), "spans")
    model = learn(spans, workspace)
    kept = _selected(model.score(spans), model.thresholds)
    by_row = kept.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "stop", "base"))).alias("spans"))
    every = hits.select("row", "doc_id").where("place is null or place = 0").dropDuplicates(["row"])
    return every.join(by_row, "row", "left").select("doc_id", F.coalesce("spans", F.array().cast(by_row.schema["spans"].dataType)).alias("spans"))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, comma-joined."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", _name(x["kind"]), x["start"].cast("string"), x["stop"].cast("string"))), ",")


def redacted(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    in_order = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], (a["start"] - b["start"]).cast("int")).otherwise((b["stop"] - a["stop"]).cast("int")))
    begin = F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def add(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        mark = F.concat(F.lit("<"), _name(span["kind"]), F.lit(">"))
        done = F.when(span["start"] >= state["at"], F.concat(state["done"], between, mark)).otherwise(state["done"])
        return F.struct(done.alias("done"), F.greatest(state["at"], span["stop"]).alias("at"))

    return F.aggregate(in_order, begin, add, lambda state: F.concat(state["done"], F.substring(text, (state["at"] + 1).cast("int"), F.length(text))))
