"""Benchmark questions inside documents, also when their numbers, names and units were changed.

Texts become templates: numbers, units and names are replaced by typed
placeholders, the slots. Windows of template words are joined by hash between
benchmark and documents. Where they line up, the slots must agree: one value of the
question may not stand for two different values in the document. Windows of the plain words
are joined beside them, so that a verbatim copy counts whatever its slots are. Everything
runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import sent_if_small, staged

#: Words that name what the number before them measures.
UNITS = (
    "mm cm m km in ft yd mi mg g kg t lb oz ml l s sec min h hr hrs day days week weeks month months year years "
    "second seconds minute minutes hour hours meter meters metre metres mile miles foot feet inch inches gram grams "
    "kilogram kilograms liter liters litre litres dollar dollars euro euros cent cents percent usd eur gbp"
).split()
_NAME, _NUMBER, _UNIT = "\ue000", "\ue001", "\ue002"  # private characters, which texts hardly hold
_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”„«»‘’…–—"
_SMALL = 1_000_000  # rows of at most 50 bytes that may be sent to every task


def _words(text: Column) -> Column:
    return F.filter(F.split(F.translate(F.lower(text), _PUNCTUATION, ""), r"\s+"), lambda w: w != "")


def plain_words(text: str) -> Column:
    """The lower-case words of a text without punctuation; a null text has none."""
    return _words(F.coalesce(F.col(text).cast("string"), F.lit("")))


def template_words(text: str) -> Column:
    """The same words with slots for values, one for one.

    A name is a capitalised word that follows a lower-case letter, a digit or a comma and one space,
    so that the first word of a sentence is none.
    """
    out = F.coalesce(F.col(text).cast("string"), F.lit(""))
    out = F.regexp_replace(out, r"(?<=[\p{Ll}\d,] )\p{Lu}\p{Ll}+", _NAME)
    out = F.regexp_replace(out, r"\d+(?:[.,:/]\d+)*", _NUMBER)
    return _words(F.regexp_replace(out, rf"(?<={_NUMBER} )(?i:{'|'.join(UNITS)})\b", _UNIT))


def _windows(words: Column, size: int) -> Column:
    """The hash of every ``size`` neighbouring words; of all words where there are fewer."""
    last = F.greatest(F.size(words) - size + 1, F.lit(1))
    return F.when(F.size(words) > 0, F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, size))))


def _telling_windows(own: DataFrame, least_share: float, in_passage: int) -> DataFrame:
    """The windows of each item of which every text that holds the item has at least one: ``item_id, window``.

    A text with ``least_share`` of an item's windows lacks too few to miss all of its rarest ones. A text with a passage has
    ``in_passage`` neighbouring windows, and of any so many the rarest is taken. Rare means in few items.
    """
    own = own.join(own.groupBy("window").agg(F.count(F.lit(1)).alias("items")), "window")
    kind = Window.partitionBy("item_id", "exact")
    needed = F.ceil(F.count(F.lit(1)).over(kind) * F.lit(least_share) - 1e-9)
    spare = F.count(F.lit(1)).over(kind) - needed
    rare = own.withColumn("rare", F.row_number().over(kind.orderBy("items", "item_at")) <= spare + 1)

    places = own.groupBy("item_id", "item_at").agg(F.max("items").alias("items"))
    ahead = Window.partitionBy("item_id").orderBy("item_at").rowsBetween(0, in_passage - 1)
    # Of equally rare places the last is taken, as it serves the most passages.
    rarest = F.min(F.struct("items", (-F.col("item_at")).alias("before"))).over(ahead)
    places = places.select("item_id", rarest.alias("rarest"), F.count(F.lit(1)).over(ahead).alias("n"))
    places = places.where(F.col("n") == in_passage).select("item_id", (-F.col("rarest.before")).alias("item_at")).distinct()
    in_passages = own.join(places, ["item_id", "item_at"])
    return rare.where("rare").select("item_id", "window").union(in_passages.select("item_id", "window")).distinct()


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window: int = 5, least_share: float = 0.8, passage: int = 13
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    A document holds an item if at least ``least_share`` of the item's windows occur in it, either
    word for word in any case, or as templates with consistent slots. It also holds an item if ``passage`` neighbouring
    words of it occur with consistent slots, whatever share of the item that is. Returns doc_id, item_id, share (the
    greater one), and reworded: whether some value differs from the item's. Each pair comes once.

    Null ids and null or empty texts match nothing. An item with fewer words than a window is found word for word
    anywhere, and as a template only in texts that are the same template as a whole. Template windows of an item in which
    more than half of the words are slots say too little and are not counted. Equal items each match; rows with equal
    ids count as one document. Other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select(
        F.col("item_id"), template_words("text").alias("template"), plain_words("text").alias("plain")
    )
    slots = F.array(F.lit(_NAME), F.lit(_NUMBER), F.lit(_UNIT))
    own = items.select("item_id", "template", F.posexplode(_windows(F.col("template"), window)).alias("item_at", "window"))
    part = F.slice("template", F.col("item_at") + 1, window)
    own = own.where(2 * F.size(F.filter(part, lambda w: F.array_contains(slots, w))) <= F.size(part)).drop("template")
    exact = items.select("item_id", F.posexplode(_windows(F.col("plain"), window)).alias("item_at", "window"))
    own = own.withColumn("exact", F.lit(False)).union(exact.withColumn("exact", F.lit(True)))
    own = staged(own.distinct(), "benchmark")
    in_passage = max(1, passage - window + 1)  # windows
    keys = staged(_telling_windows(own, least_share, in_passage), "benchmark")

    words = F.size("plain")
    short = [r[0] for r in items.where((words > 0) & (words < window)).select(words).distinct().collect()]
    windows = F.array(
        *(_windows(F.col("plain"), size) for size in (window, *short)),
        F.when(F.col("template") != F.col("plain"), _windows(F.col("template"), window)),
    )

    def placed(texts: DataFrame) -> DataFrame:
        texts = texts.select("doc_id", template_words("text").alias("template"), plain_words("text").alias("plain"))
        every = texts.select("doc_id", F.explode(windows).alias("windows"))
        return every.select("doc_id", F.posexplode("windows").alias("at", "window"))

    # Only pairs that share a telling window are compared in full, so a phrase of many items does not pair a text with all of them.
    texts = docs.where("doc_id is not null").select("doc_id", "text")
    likely = staged(placed(texts).join(sent_if_small(keys, _SMALL), "window").select("doc_id", "item_id").distinct(), "benchmark")
    sought = staged(likely.join(sent_if_small(own, _SMALL), "item_id"), "benchmark")
    likely_texts = texts.join(sent_if_small(likely.select("doc_id").distinct(), _SMALL), "doc_id")
    found = (
        placed(likely_texts)
        .join(sent_if_small(sought, _SMALL), ["doc_id", "window"])
        .groupBy("doc_id", "item_id", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set(F.when(~F.col("exact"), F.col("item_at"))).alias("places"),
            F.collect_set(F.when(F.col("exact"), F.col("item_at"))).alias("exact"),
        )
    )

    def share(places: Column, exact: Column) -> Column:
        """The greater share of the item's windows; an item may have no template windows."""
        return F.greatest(F.try_divide(places, "windows"), exact / F.col("exact_windows"))

    # An item's share over all shifts bounds its share over the consistent ones.
    totals = own.groupBy("item_id").agg(
        F.count_if(~F.col("exact")).alias("windows"), F.count_if(F.col("exact")).alias("exact_windows")
    )
    enough = found.groupBy("doc_id", "item_id").agg(
        F.collect_list(F.struct("shift", "places", "exact")).alias("runs"),
        F.sum(F.size("places")).alias("n"),
        F.sum(F.size("exact")).alias("n_exact"),
        F.max(F.size(F.array_union("places", "exact"))).alias("longest"),
    )
    enough = enough.join(sent_if_small(totals, _SMALL), "item_id").where(
        (share(F.col("n"), F.col("n_exact")) >= least_share) | (F.col("longest") >= in_passage)
    )
    pairs = staged(enough.select("doc_id", "item_id", "windows", "exact_windows", "runs"), "benchmark")

    ids = pairs.select("doc_id").distinct()
    texts = docs.join(sent_if_small(ids, _SMALL), "doc_id").select(
        "doc_id", plain_words("text").alias("doc_plain")
    )
    runs = (
        pairs.join(texts, "doc_id")
        .join(sent_if_small(items, _SMALL // 20), "item_id")
        .select("doc_id", "item_id", "windows", "exact_windows", "template", "plain", "doc_plain", F.explode("runs").alias("run"))
    )

    def values(places: Column) -> Column:
        """The slots among the item's words at ``places`` (from 1), each with its value here and there."""
        return F.array_distinct(
            F.transform(
                F.filter(places, lambda i: F.array_contains(slots, F.get("template", i - 1))),
                lambda i: F.struct(
                    F.get("plain", i - 1).alias("item"), F.get("doc_plain", i - 1 + F.col("run.shift")).alias("doc")
                ),
            )
        )

    def consistent(values: Column) -> Column:
        return F.size(values) == F.size(F.array_distinct(F.transform(values, lambda v: v["item"])))

    def different(values: Column) -> Column:
        return F.exists(values, lambda v: v["item"] != v["doc"])

    covered = F.array_distinct(
        F.flatten(F.transform("run.places", lambda p: F.sequence(p + 1, F.least(p + window, F.size("plain")))))
    )
    matched = F.array_union("run.places", "run.exact")
    starts = F.filter(
        "matched", lambda p: F.forall(F.sequence(p, p + in_passage - 1), lambda q: F.array_contains("matched", q))
    )
    passages = F.transform(starts, lambda p: values(F.sequence(p + 1, p + in_passage + window - 1)))
    runs = runs.withColumns({"values": values(covered), "matched": matched}).withColumn("passages", F.filter(passages, consistent))

    def number(places: Column) -> Column:
        return F.size(F.array_distinct(F.flatten(F.collect_list(places))))

    return (
        runs.withColumn("consistent", consistent(F.col("values")))
        .groupBy("doc_id", "item_id", "windows", "exact_windows")
        .agg(
            number(F.when(F.col("consistent"), F.col("run.places"))).alias("n"),
            number(F.col("run.exact")).alias("n_exact"),
            F.max((F.col("consistent") & different(F.col("values"))) | F.exists("passages", different)).alias("reworded"),
            F.max(F.size("passages") > 0).alias("passage"),
        )
        .withColumn("share", share(F.col("n"), F.col("n_exact")))
        .where((F.col("share") >= least_share) | F.col("passage"))
        .select("doc_id", "item_id", "share", "reworded")
    )
