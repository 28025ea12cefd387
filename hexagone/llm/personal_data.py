"""Find personal data: exact rules for common kinds, boosted trees for everything else.

E-mail addresses, IP addresses, payment cards and phone numbers are found by
fixed patterns and checks.  Looser generators then propose further spans (long
mixed tokens, long digit groups, anything around an ``@``), which may overlap.
Gradient-boosted trees score each from its format and the text around it, and a
threshold per generator, calibrated on held-out spans, selects those to add.

The trees learn from every span of the corpus that can be labelled: one that
overlaps an exact find or follows a cue such as ``token =`` is an example of personal
data, plain words are counter-examples, all others tell nothing.  Generated
dates, book numbers, versions, slugs and handles are further counter-examples, as a
corpus does not tell these from personal data.  Half of the examples hide their context, so format alone can also carry a span.
The trees see each feature as flags, one per step that it reaches.  Spans with equal flags
are merged into one weighted example, which keeps training short on any corpus.

Built of DataFrame functions and Spark's own trees; no Python runs on the executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from hexagone.sources.storage import shared_root

BASE_KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "address": r"(?:\G|(?<![^\x20\t-\r@]))[^\x20\t-\r@]++@[^\x20\t-\r@]++",
    "secret": r"(?:\G|(?<![A-Za-z0-9_+/=-]))[A-Za-z0-9_+/=-]{16,}+",
    "number": r"[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
}
"""Leftmost matches, with possessive repeats so that no text makes matching slow or deep."""

GENERATORS = ("address", "secret", "number")
CONTEXT = 24
CUES = {
    "key": r"(?i)(?:token|secret|passw|pwd|key|auth|credential)\w*[\"' ]*[:=][\"' ]*$",
    "contact": r"(?i)(?:tel|phone|call|fax|mobile|mail|contact)\w*[ :.]*$",
    "account": r"(?i)(?:card|iban|account|visa|passport|ssn)\w*[ :.]*$",
}
SHAPES = {
    "year": r"(?:^|[^0-9])(?:19|20)[0-9]{2}(?:[^0-9]|$)",
    "book": r"^97[89][\x20-]?[0-9]",
    "slug": r"^[A-Za-z]+(?:[_/-](?:[A-Za-z]+|[0-9]{1,4}))+$",
    "domain": r"[A-Za-z0-9]@[^@]*\.[A-Za-z]{2,}",
}
FEATURES = ["length", "digits", "upper", "vowels", "hexadecimal", "marks", "switches", *SHAPES, *CUES, "quoted"]
_SHARES = (0.01, 0.125, 0.25, 0.375, 0.5, 0.625, 0.75, 0.875, 1.0)
STEPS = {
    "length": (8, 10, 12, 14, 16, 18, 20, 24, 28, 32, 40, 48, 64, 128), "switches": (1, 2, 3, 4, 6, 8, 12, 16),
    **dict.fromkeys(["digits", "upper", "vowels", "hexadecimal", "marks"], _SHARES),
}
"""Where a feature's flags are set; features without steps are flags themselves."""

FLAGS = {f"{name}_{number}": (name, step) for name in FEATURES for number, step in enumerate(STEPS.get(name, (1,)))}
ORDINARY = 4_000
"""Texts generated with ordinary spans that hold digits or an ``@``."""

ORDINARY_SHARE = 0.2
"""Least weight of the ordinary spans, against that of the corpus's examples."""

TREES = 10
LEAST_PRECISION = 0.98

SPAN_TYPE = "array<struct<start:int,end:int,value:string>>"


def locate(text: Column, pattern: str) -> Column:
    """All matches of a pattern with their start and end in code points."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, matches, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def follow(so_far: Column, step: Column) -> Column:
        start = so_far["at"] + step["gap"]
        end = start + F.length(step["value"])
        span = F.struct(start.alias("start"), end.alias("end"), step["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(so_far["found"], F.array(span)).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN_TYPE).alias("found"))
    return F.aggregate(F.filter(steps, lambda s: s["value"].isNotNull()), begin, follow)["found"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _validator(kind: str) -> Callable[[Column], Column]:
    """What a match of a base kind must also fulfil."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
        return lambda span: span["value"].rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return lambda span: F.length(_digits(span["value"])).between(12, 19) & F.call_function(
            "luhn_check", _digits(span["value"]))
    if kind == "phone":
        return lambda span: F.length(_digits(span["value"])).between(9, 15)
    return lambda span: F.lit(True)


def _found(text: Column, kind: str) -> Column:
    """Matches of one kind; texts without a character that every match has are not searched."""
    possible = text.contains("@") if kind in ("email", "address") else text.rlike("[0-9]")
    return F.when(possible, locate(text, PATTERNS[kind])).otherwise(F.array().cast(SPAN_TYPE))


def find_spans(documents: DataFrame) -> DataFrame:
    """Per document the checked spans of each base kind, and all proposed spans with their context."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", text.alias("text"))
    rows = rows.select("*", *(_found(F.col("text"), kind).alias(kind) for kind in PATTERNS))

    def proposed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"),
            F.substring("text", F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1, F.least(s["start"], F.lit(CONTEXT)))
            .alias("before")))

    base = [F.filter(kind, _validator(kind)).alias(kind) for kind in BASE_KINDS]
    return rows.select("row", "doc_id", *base, F.concat(*map(proposed, GENERATORS)).alias("proposed"))


def _share(value: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(value, f"[^{pattern}]", "")) / F.length(value)


def describe(found: DataFrame) -> DataFrame:
    """One row per proposed span with its features and, where it can be told, its label."""
    exact = F.concat(*(F.transform(k, lambda s: F.struct(s["start"], s["end"])) for k in BASE_KINDS)).alias("exact")
    spans = found.where(F.size("proposed") > 0).select("row", exact, F.explode("proposed").alias("span")).select(
        "row", "exact", "span.*")
    value, before = F.col("value"), F.col("before")
    as_number = lambda x: x.cast("double")
    features = {
        "length": as_number(F.length(value)), "digits": _share(value, "0-9"), "upper": _share(value, "A-Z"),
        "vowels": _share(value, "aeiouAEIOU"), "hexadecimal": _share(value, "0-9a-f"),
        "marks": _share(value, r"\x20().@+/=_-"),
        "switches": as_number(F.size(F.regexp_extract_all(value, F.lit("[0-9][A-Za-z]|[A-Za-z][0-9]"), F.lit(0)))),
        **{shape: as_number(value.rlike(pattern)) for shape, pattern in SHAPES.items()},
        **{cue: as_number(before.rlike(pattern)) for cue, pattern in CUES.items()},
        "quoted": as_number(before.rlike("[\"'=:]$")),
    }
    overlaps = F.exists("exact", lambda s: (s["start"] < F.col("end")) & (s["end"] > F.col("start")))
    inside = F.exists("exact", lambda s: (s["start"] <= F.col("start")) & (s["end"] >= F.col("end")))
    cued = before.rlike(CUES["key"]) & value.rlike("[0-9]")
    label = F.when(overlaps | cued, 1.0).when(~value.rlike("[0-9@]"), 0.0)
    return spans.withColumns(features).select(
        "row", "kind", "start", "end", *FEATURES, label.alias("label"), inside.alias("known"),
        F.xxhash64("value", "before").alias("order"))


def ordinary_spans(spark: SparkSession) -> DataFrame:
    """Described spans of generated dates, times, book numbers, versions, slugs and handles, none of them personal."""

    def pick(what: int, below: int) -> Column:
        return F.pmod(F.xxhash64("id", F.lit(what)), F.lit(below)).cast("int")

    def digits(what: int, n: int) -> Column:
        return F.lpad(pick(what, 10 ** n).cast("string"), n, "0")

    def word(what: int) -> Column:
        words = "annual report final draft summer meeting notes release build index chapter image review team".split()
        return F.element_at(F.array(*map(F.lit, words)), pick(what, len(words)) + 1)

    day = F.date_add(F.lit("1950-01-01").cast("date"), pick(0, 30_000))
    year = F.year(day)
    forms = [
        F.concat_ws(" ", day.cast("string"), F.concat_ws(":", digits(1, 2), digits(2, 2))),
        F.concat_ws("-", year, year + pick(1, 9) + 1),
        F.date_format(day, "dd.MM.yyyy"),
        F.concat_ws("-", F.lit("978"), digits(1, 1), digits(2, 2), digits(3, 6), digits(4, 1)),
        F.concat(F.lit("978"), digits(1, 5), digits(2, 5)),
        F.concat_ws(".", pick(1, 20), pick(2, 100), F.date_format(day, "yyyyMMdd")),
        F.concat_ws("-", word(1), word(2), year, word(3), word(4)),
        F.concat(word(1), F.lit("@"), F.concat_ws(".", pick(2, 20), pick(3, 30), pick(4, 10))),
        F.concat(F.lit("(@"), word(1), digits(2, 2), F.lit(")")),
    ]
    text = F.concat(word(5), F.lit(" "), F.element_at(F.array(*forms), F.pmod("id", F.lit(len(forms))).cast("int") + 1))
    found = find_spans(spark.range(ORDINARY).select(F.col("id").alias("doc_id"), text.alias("text")))
    return describe(found).where("coalesce(label, 0) = 0").withColumn("label", F.lit(0.0))


def _flagged(spans: DataFrame) -> DataFrame:
    """Spans with their features as flags, declared binary so that the trees need no sampled split points."""
    return spans.select("*", *(
        (F.col(name) >= step).cast("double").alias(flag, metadata={"ml_attr": {"type": "binary", "name": flag}})
        for flag, (name, step) in FLAGS.items()))


def merge_examples(spans: DataFrame) -> DataFrame:
    """All labelled spans as (kind, label, held_out, flags, n), where ``n`` counts the equal ones."""
    hidden = F.pmod("order", F.lit(2)) == 0
    shown = spans.where("label is not null").withColumns(
        {c: F.when(hidden, 0.0).otherwise(F.col(c)) for c in [*CUES, "quoted"]})
    held_out = F.pmod(F.shiftright("order", 1), F.lit(4)) == 0
    return _flagged(shown.withColumn("held_out", held_out)).groupBy("kind", "label", "held_out", *FLAGS).agg(
        F.count("*").alias("n"))


def select_spans(spans: DataFrame) -> DataFrame:
    """Train on all labelled spans and return (row, kind, start, end) of those to add."""
    examples = merge_examples(spans).withColumn("ordinary", F.lit(False)).unionByName(
        merge_examples(ordinary_spans(spans.sparkSession)).withColumn("ordinary", F.lit(True))).checkpoint()
    totals = examples.groupBy("ordinary", "label").agg(F.sum("n").alias("n")).collect()
    if {r["label"] for r in totals} != {0.0, 1.0}:
        return spans.where("false").select("row", "kind", "start", "end")
    ordinary, others = (sum(r["n"] for r in totals if r["ordinary"] == which) for which in (True, False))
    weight = F.when(F.col("ordinary"), max(1.0, ORDINARY_SHARE * others / ordinary)).otherwise(1.0)
    examples = examples.withColumn("weight", F.col("n") * weight)
    assemble = VectorAssembler(inputCols=list(FLAGS), outputCol="features").transform
    trees = GBTClassifier(maxIter=TREES, maxDepth=3, seed=1, weightCol="weight").fit(
        assemble(examples.where("not held_out")))

    def scored(flagged: DataFrame) -> DataFrame:
        return trees.transform(assemble(flagged)).withColumn(
            "score", F.floor(vector_to_array("probability")[1] * 100).cast("int"))

    counts = scored(examples.where("held_out")).groupBy("kind", "score").agg(
        F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("all")).collect()
    thresholds = {}
    for kind in GENERATORS:
        own = [r for r in counts if r["kind"] == kind]
        if not 0 < sum(r["right"] for r in own) < sum(r["all"] for r in own):
            continue  # Precision says nothing unless both labels are held out.
        right = total = 0
        for row in sorted(own, key=lambda r: -r["score"]):
            right, total = right + row["right"], total + row["all"]
            if right >= LEAST_PRECISION * total and row["score"] >= 50:
                thresholds[kind] = row["score"]
    chosen = F.lit(False)
    for kind, least in thresholds.items():
        chosen |= (F.col("kind") == kind) & (F.col("score") >= least)
    return scored(_flagged(spans.where(~F.col("known")))).where(chosen).select("row", "kind", "start", "end")


def find_personal_data(documents: DataFrame) -> DataFrame:
    """(doc_id, base, added) per document: arrays of (start, end, kind) in order of start, then kind.

    ``base`` has the exact kinds, ``added`` what the trees chose and no exact span
    covers.  NULL or empty text has no spans; each of several equal rows gets its own.
    """
    shared_root(documents.sparkSession)
    found = find_spans(documents).checkpoint()
    order = {kind: number for number, kind in enumerate(PATTERNS)}

    def kinds(kind: str) -> Column:
        return F.transform(kind, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order[kind]).alias("place"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    place = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))[F.col("kind")]
    added = select_spans(describe(found)).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", place.alias("place"), "end", "kind"))).alias("added"))
    base = F.sort_array(F.concat(*map(kinds, BASE_KINDS)))
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return found.select("row", "doc_id", base.alias("base")).join(added, "row", "left").select(
        "doc_id", "base", F.coalesce("added", none).alias("added"))


def span_text(spans: Column) -> Column:
    """Spans written as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
