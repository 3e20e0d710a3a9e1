"""Personal data in texts: exact patterns, and spans selected by boosted trees.

Strict patterns with checks (number ranges, the Luhn sum) find what is certain.
Beside them, generators with high recall propose everything that resembles an
e-mail address, an IP address, a card or a phone number; their spans may
overlap. Gradient-boosted trees learn how personal data looks and what stands
around it: the certain spans are examples of it, and what fails the checks or is
certain to be of another kind are examples of what is not. Candidates that pass
the checks but are written in another way than the strict patterns ask, such as
a phone number without a country code, are neither; the trees decide on them.
For each kind the lowest score is chosen at which ``precision`` of the examples
above it are certain, measured on examples the trees were not fitted on, and the
undecided candidates from that score on are selected.

Everything is DataFrame functions. Spark gives matches without their places,
so texts are also split at the matches, and places are summed up from lengths.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.staging import staged
from salesmart.llm.text_keys import text_or_empty

KINDS = ("email", "ip", "card", "phone")

# The greedy patterns, written so that Java neither backtracks nor starts again inside a run that has failed:
# possessive repetition, and starts only at the beginning of a run or where the last match ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++)(?:\.[0-9]++)(?:\.[0-9]++)",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
GENERATORS = {
    "email": r"[\p{L}\p{N}_][\p{L}\p{M}\p{N}._%+&'-]{0,79}+@[\p{L}\p{M}\p{N}-]{1,63}+(?:\.[\p{L}\p{M}\p{N}-]{1,63}+)*+",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:[.:][0-9]++){3,7}+",
    "card": r"[0-9](?:[\x20./-]?[0-9]){10,24}+",
    "phone": r"[+(]?[0-9][\x20()./0-9-]{6,22}[0-9]",
}
CUES = r"(?i)mail|phone|tel|call|fax|mobil|card|visa|konto|carte|tarjeta|address|adress|direcc|\bip\b|host|server"
COUNTRY_CODE = r"^\+(?:[0-9]{1,3}(?![0-9])|[0-9]{2})[\x20.-]?"
AROUND = 24  # characters of context before a candidate
MAX_FITTED = 50_000  # candidates that the trees are fitted on
FEATURES = (
    "length", "digits", "letters", "dots", "dashes", "blanks", "brackets", "longest_run", "groups", "joined_before", "joined_after", "cue", "digit_near", "kind_no",
)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the Luhn sum is a multiple of ten: from the right, every second digit counts double, less 9 if over 9."""

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(digits), i, F.lit(1)).cast("int")
        double = F.when(digit > 4, digit * 2 - 9).otherwise(digit * 2)
        return total + F.when(i % 2 == 0, double).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _passes(kind: Column, text: Column) -> Column:
    """The checks of each kind. A match of a strict pattern that passes is certain."""
    count = F.length(_digits(text))
    parts = F.forall(F.split(text, r"\."), lambda p: F.coalesce(F.regexp_replace(p, "^0+", "").try_cast("int"), F.when(F.regexp_replace(p, "^0+", "") == "", 0), F.lit(256)) <= 255)
    return (
        F.when(kind == "email", text.rlike(r"@[^@]+\.[^@]+$"))
        .when(kind == "ip", parts & (F.size(F.split(text, r"\.")) == 4))
        .when(kind == "card", F.when(count.between(12, 19), _luhn(_digits(text))).otherwise(False))
        .otherwise(count.between(9, 15))
    )


def _found(text: Column, patterns: dict[str, str], generated: bool) -> Column:
    """For each kind an array of the matches, each with the length of the text since the match before and what stands around it."""

    def matches(kind: str, pattern: str) -> Column:
        between, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return F.struct(F.lit(kind).alias("kind"), F.lit(generated).alias("generated"), between.alias("between"), hits.alias("hits"))

    return F.array(*[matches(k, p) for k, p in patterns.items()])


def _spans(texts: DataFrame) -> DataFrame:
    """One row per match of any pattern: row, kind, generated, start, end, text, before, after."""
    found = texts.select("row", F.explode(F.concat(_found(F.col("text"), PATTERNS, False), _found(F.col("text"), GENERATORS, True))).alias("f")).where(F.size("f.hits") > 0)
    one = F.transform(
        "f.hits",
        lambda hit, i: F.struct(
            hit.alias("text"),
            F.length(F.get("f.between", i)).cast("long").alias("gap"),
            F.right(F.get("f.between", i), F.lit(AROUND)).alias("before"),
            F.left(F.get("f.between", i + 1), F.lit(2)).alias("after"),
        ),
    )
    rows = staged(found.select("row", "f.kind", "f.generated", F.posexplode(one).alias("nth", "m")).select("row", "kind", "generated", "nth", "m.*"), "pattern_matches")
    so_far = Window.partitionBy("row", "kind", "generated").orderBy("nth").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("text")).over(so_far)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("text"))


def _count(pattern: str) -> Column:
    return F.regexp_count("form", F.lit(pattern)).cast("double")


def _with_features(candidates: DataFrame) -> DataFrame:
    """Format and context of a candidate; nothing that the checks look at beyond the number of digits.

    The country code is left out, as every certain phone number has one: it would tell the strict pattern, not the phone number.
    """
    candidates = candidates.withColumn("form", F.regexp_replace("text", COUNTRY_CODE, ""))
    runs = F.transform(F.regexp_extract_all("form", F.lit("[0-9]+"), F.lit(0)), lambda r: F.length(r))
    values = {
        "length": F.length("form").cast("double"), "digits": _count("[0-9]"), "letters": _count(r"\p{L}"), "dots": _count(r"\."), "dashes": _count("-"),
        "blanks": _count(" "), "brackets": _count("[()]"), "longest_run": F.coalesce(F.array_max(runs), F.lit(0)).cast("double"),
        "groups": F.size(runs).cast("double"), "joined_before": F.col("before").rlike(r"[\p{L}0-9_.=/-]$").cast("double"),
        "joined_after": F.col("after").rlike(r"^[\p{L}0-9_=/-]").cast("double"), "cue": F.col("before").rlike(CUES).cast("double"),
        "digit_near": F.col("before").rlike("[0-9]").cast("double"), "kind_no": F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("double"),
    }
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(candidates.withColumns(values)).drop("form", *FEATURES)


def _selected(spans: DataFrame, precision: float) -> DataFrame:
    """Candidates beside the certain spans that the boosted trees select. The label is null where neither a pattern nor a check decides."""
    certain = spans.where(~F.col("generated"))
    same = ["row", "kind", "start", "end"]
    known = certain.groupBy("row", "start", "end").agg(F.collect_set("kind").alias("known"))
    label = F.when(F.array_contains("known", F.col("kind")), 1.0).when(F.col("known").isNotNull() | ~_passes(F.col("kind"), F.col("text")), 0.0)
    candidates = spans.where("generated").join(known, ["row", "start", "end"], "left").withColumn("label", label).drop("known")
    candidates = staged(_with_features(candidates).withColumn("part", F.pmod(F.xxhash64("text", "before"), F.lit(3))), "candidates")
    fitted = candidates.where("part > 0 AND label IS NOT NULL").orderBy(F.xxhash64("text", "before", "row", "start")).limit(MAX_FITTED)
    if fitted.agg(F.count_distinct("label")).first()[0] < 2:
        return certain.limit(0)
    model = GBTClassifier(maxIter=8, maxDepth=4, stepSize=0.3, seed=3).fit(staged(fitted.select("features", "label"), "fitted_candidates"))
    scored = staged(
        model.transform(candidates).select(*same, "text", "label", "part", F.floor(vector_to_array("probability")[1] * 100).alias("score")), "scored_candidates"
    )
    # At most a hundred scores for each kind.
    above = Window.partitionBy("kind").orderBy(F.desc("score"))
    thresholds = (
        scored.where("part = 0 AND label IS NOT NULL").groupBy("kind", "score").agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("all"))
        .withColumn("precision", F.sum("hits").over(above) / F.sum("all").over(above))
        .where(F.col("precision") >= precision).groupBy("kind").agg(F.min("score").alias("least"))
    )
    chosen = scored.join(F.broadcast(thresholds), "kind").where("score >= least AND label IS NULL")
    # A candidate that shares text with a certain span adds something only if it is the whole of which the strict pattern found a part.
    taken = certain.select("row", F.col("kind").alias("as"), F.col("start").alias("from"), F.col("end").alias("to")).alias("t")
    shares = (F.col("c.row") == F.col("t.row")) & (F.col("start") < F.col("to")) & (F.col("end") > F.col("from"))
    whole = (F.col("start") <= F.col("from")) & (F.col("end") >= F.col("to")) & F.col("kind").isin(F.col("as"), "email")
    return chosen.alias("c").join(taken, shares & ~whole, "left_anti")


def _listed(spans: Column) -> Column:
    """``kind:start:end`` by start, then kind, joined by commas."""
    in_order = F.sort_array(spans)
    return F.array_join(F.transform(in_order, lambda s: F.concat_ws(":", F.get(F.array(*map(F.lit, KINDS)), s["kind_no"]), s["start"], s["end"])), ",")


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", precision: float = 0.95) -> DataFrame:
    """One row per row of ``docs``: doc_id, certain and selected spans.

    Both are arrays of (start, kind_no, end), in code points with the end
    exclusive; ``kind_no`` counts in ``KINDS``. Null and empty texts have none.
    Other columns are not read, and rows that repeat are searched each for
    itself. Most texts hold neither a digit nor an ``@`` and are only scanned.
    """
    text = text_or_empty(F.col(text_col))
    texts = docs.select(F.col(id_col).alias("doc_id"), F.when(text.rlike("[0-9@]"), text).alias("text"))
    rows = staged(texts.withColumn("row", F.when(F.col("text").isNotNull(), F.monotonically_increasing_id())), "searched_texts")
    spans = _spans(rows.where("row IS NOT NULL"))
    spans = staged(spans.where(F.col("generated") | _passes(F.col("kind"), F.col("text"))), "spans")
    added = _selected(spans, precision)
    both = spans.where(~F.col("generated")).select("row", "kind", "start", "end", F.lit(True).alias("certain")).unionByName(
        added.select("row", "kind", "start", "end", F.lit(False).alias("certain"))
    )
    kind_no = reduce(lambda out, i: out.when(F.col("kind") == KINDS[i], i), range(1, len(KINDS)), F.when(F.col("kind") == KINDS[0], 0))
    span = F.struct("start", kind_no.alias("kind_no"), "end")
    by_row = both.groupBy("row").agg(
        F.collect_list(F.when(F.col("certain"), span)).alias("certain"), F.collect_list(F.when(~F.col("certain"), span)).alias("selected")
    )
    with_spans = rows.where("row IS NOT NULL").select("doc_id", "row").join(by_row, "row", "left").drop("row")
    none = F.array().cast(by_row.schema["certain"].dataType)
    without = rows.where("row IS NULL").select("doc_id", none.alias("certain"), none.alias("selected"))
    filled = with_spans.select("doc_id", *[F.coalesce(c, none).alias(c) for c in ("certain", "selected")])
    return filled.unionByName(without)


def span_report(found: DataFrame) -> DataFrame:
    """Counts of certain spans by kind, the SHA-256 of their list, and the list of all spans."""
    kinds = F.transform("certain", lambda s: s["kind_no"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_listed(F.col("certain")), 256).alias("base_sha256"), _listed(F.concat("certain", "selected")).alias("spans"))
