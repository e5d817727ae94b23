"""A training mix whose sources have given shares, dealt out to shards.

Each source's documents are put in a hashed order and taken whole from its start, as
often as its share asks. Where the target falls inside a document, the source either stays just below its target or goes
just beyond it, by a hashed draw whose mean is the target. That stretch of words is cut
into blocks, and a splitting tree deals the blocks out: at each node the shards are
halved, and a multivariate hypergeometric draw says how many blocks of each source go
left, as if all blocks had been shuffled together. The mix is written shard by shard, each in an order of its own. Only
counts pass through the tree. Everything runs on built-in functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import running_totals, sent_if_small, staged, unused_names

_BLOCKS = 64  # per shard
_GROUP = 64  # sources that are not worth splitting
_REPEATS = 3  # times that a source may be used at most
_SMALL = 500_000  # sources that may be sent to every task


def word_count(text: str) -> Column:
    """Words between ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame) -> DataFrame:
    """The words that the mix takes from each source.

    ``sizes`` has source and size. Sources in code point order, null last, weigh 1,
    2, 3 and so on in turn, and share the total of all sizes. No target exceeds
    three times its source's size; what is cut off is shared again by weight among
    the others. Returns source, source_size, source_base (the size of all sources before it), number (from 0) and target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("one", F.lit(1))
    order = [F.col("source").asc_nulls_last()]
    sources = running_totals(sources, order, {"source_base": "source_size", "number": "one"}, "mixing")
    sources = sources.withColumn("weight", F.col("number") % 3 + 1).withColumn("most", _REPEATS * F.col("source_size"))
    # Targets are min(most, level * weight). Sources are cut off in the order of most / weight, up to the
    # first whose share of what is left fits.
    ratio = F.col("most") / F.col("weight")
    filled = running_totals(sources, [ratio, F.col("number")], {"cut": "most", "gone": "weight"}, "mixing")
    total, weights = sources.agg(F.sum("source_size"), F.sum("weight")).first()
    level = (F.lit(total) - F.col("cut")) / (F.lit(weights) - F.col("gone"))
    fits = filled.withColumn("level", level).where(F.col("level") <= ratio * (1 + 1e-12))
    found = fits.agg(F.min_by("level", F.struct(ratio, "number"))).first()[0] or 0.0
    target = F.least(F.col("most").cast("double"), found * F.col("weight"))
    return sources.select("source", "source_size", "source_base", "number", target.alias("target"))


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, with a relative error below 1e-12."""
    x = n + 9.0
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return series - F.log((n + 1.0) * (n + 2.0) * (n + 3.0) * (n + 4.0)) - F.log((n + 5.0) * (n + 6.0) * (n + 7.0) * (n + 8.0))


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def hypergeometric(draws: Column, marked: Column, population: Column, chance: Column) -> Column:
    """How many of ``draws`` from a population are marked, by inverting the distribution at ``chance`` in [0, 1).

    Counts more than 12 standard deviations from the mean, whose probability is below any double's precision, are left out.
    """
    n, k, total = (c.cast("double") for c in (draws, marked, population))
    mean = n * k / F.greatest(total, F.lit(1.0))
    reach = 12 * F.sqrt(mean * (1 - k / F.greatest(total, F.lit(1.0)))) + 12
    low = F.greatest(F.lit(0.0), n + k - total, F.floor(mean - reach)).cast("bigint")
    high = F.least(n, k, F.ceil(mean + reach)).cast("bigint")

    def log_weight(x: Column) -> Column:
        parts = (x, k - x, n - x, total - k - n + x)
        return -sum((_log_factorial(p) for p in parts[1:]), _log_factorial(parts[0]))

    def draw(weights: Column) -> Column:
        sum_ = F.aggregate(weights, F.lit(0.0), lambda a, w: a + w)

        def count(limit: Column) -> Column:
            start = F.struct(F.lit(0.0).alias("sum"), F.lit(0).cast("bigint").alias("n"))
            step = lambda a, w: F.struct(
                (a["sum"] + w).alias("sum"), (a["n"] + (a["sum"] + w <= limit).cast("bigint")).alias("n")
            )
            return F.aggregate(weights, start, step)["n"]

        return _let(chance * sum_, count)

    middle = F.least(F.greatest(F.floor(mean), low), high).cast("double")
    weights = _let(
        log_weight(middle), lambda top: F.transform(F.sequence(low, high), lambda x: F.exp(log_weight(x.cast("double")) - top))
    )
    return F.least(low + _let(weights, draw), high)


def _chance(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / float(1 << 53)


def _drawn(blocks: str, draws: Column, *keys: Column) -> Column:
    """How many of ``draws`` blocks come from each entry of an array of block counts, all blocks being equally likely."""

    def step(state: Column, i: Column) -> Column:
        own = F.get(blocks, i)
        return _let(
            hypergeometric(state["draws"], own, state["left"], _chance(*keys, i)),
            lambda n: F.struct(
                F.array_append(state["taken"], n).alias("taken"), (state["draws"] - n).alias("draws"), (state["left"] - own).alias("left")
            ),
        )

    start = F.struct(F.array().cast("array<bigint>").alias("taken"), draws.alias("draws"), _total(blocks).alias("left"))
    return F.aggregate(F.sequence(F.lit(0), F.size(blocks) - 1), start, step)["taken"]


def _total(blocks: str) -> Column:
    return F.aggregate(blocks, F.lit(0).cast("bigint"), lambda a, b: a + b)


def split_blocks(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal each source's blocks out to 2^levels shards of equal size.

    ``quotas`` has number and blocks. Returns number, shard, first_block and n_blocks: each shard
    gets a stretch of blocks of each source that no other has.

    Many sources are split in groups. A node first draws how many blocks each group gives, and then every group draws its
    sources' blocks in a task of its own, so no task holds more than about eight times the square root of all sources.
    """
    groups = max(1, math.isqrt(quotas.count() // _GROUP))
    ordered = F.array_sort(F.collect_list(F.struct("number", "blocks")))
    nodes = quotas.groupBy((F.col("number") % groups).alias("group")).agg(ordered.alias("of"))
    nodes = nodes.select(F.lit(0).cast("bigint").alias("shard"), "group", F.col("of.number"), F.col("of.blocks"))
    for level in range(levels):
        of_group = F.array_sort(F.collect_list(F.struct("group", _total("blocks").alias("blocks"))))
        totals = nodes.groupBy("shard").agg(of_group.alias("of")).select("shard", "of.group", "of.blocks")
        half = F.floor(_total("blocks") / 2)
        given = _drawn("blocks", half, F.lit(seed), F.lit(level), F.col("shard"), F.lit(-1)) if groups > 1 else F.array(half)
        totals = totals.withColumn("draws", given).select("shard", F.explode(F.arrays_zip("group", "draws")).alias("of"))
        nodes = nodes.join(totals.select("shard", "of.group", "of.draws"), ["shard", "group"])
        taken = _drawn("blocks", F.col("draws"), F.lit(seed), F.lit(level), F.col("shard"), F.col("group"))
        nodes = staged(nodes.withColumn("taken", taken), "mixing")
        halves = F.array(F.col("taken"), F.zip_with("blocks", "taken", lambda b, t: b - t))
        nodes = nodes.select("shard", "group", "number", F.posexplode(halves).alias("half", "blocks"))
        nodes = nodes.select((2 * F.col("shard") + F.col("half")).alias("shard"), "group", "number", "blocks")
    rows = nodes.select("shard", F.explode(F.arrays_zip("number", "blocks")).alias("of"))
    rows = rows.select("shard", "of.number", F.col("of.blocks").alias("n_blocks")).where("n_blocks > 0")
    earlier = Window.partitionBy("number").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("first_block", F.coalesce(F.sum("n_blocks").over(earlier), F.lit(0)))


def _last_documents(rows: DataFrame, quota: Column, seed: int) -> DataFrame:
    """What brings each source near its quota if that falls inside a document.

    One document may be added to those that fit (the one at the quota or a later one), or the one at the quota is
    added and an earlier one left out. Of all these ways, one stays as close below the quota as possible and one goes as
    little beyond it, and a hashed draw chooses between both so that the mean is the quota. Returns number, gap (the words that are
    missing), and the rows added and left_out, which may be null.
    """
    rest, at = quota % F.col("source_size"), F.col("before") - F.col("source_base")
    rows = rows.where("size > 0").select("number", "row", "size", at.alias("at"), rest.alias("rest"))
    cuts = rows.where((F.col("at") < F.col("rest")) & (F.col("rest") < F.col("at") + F.col("size")))
    cuts = cuts.select(
        "number", F.col("row").alias("cut"), F.col("at").alias("cut_at"), F.col("size").alias("cut_size"),
        (F.col("rest") - F.col("at")).alias("gap"),
    )
    earlier = F.col("at") < F.col("cut_at")
    beyond = F.when(earlier, F.col("cut_size") - F.col("size")).otherwise(F.col("size")) - F.col("gap")
    way = F.struct(F.abs("beyond").alias("off"), (F.col("row") != F.col("cut")).alias("other"), "earlier", "row")
    best = (
        rows.join(sent_if_small(staged(cuts, "mixing"), _SMALL), "number")
        .withColumns({"beyond": beyond, "earlier": earlier})
        .groupBy("number", "cut", "gap")
        .agg(F.min(F.when(F.col("beyond") >= 0, way)).alias("over"), F.min(F.when(F.col("beyond") <= 0, way)).alias("under"))
    )
    # Leaving out the document at the quota is always possible.
    nothing = F.struct(F.col("gap").alias("off"), F.lit(True).alias("other"), F.lit(False).alias("earlier"), F.lit(None).cast("bigint").alias("row"))
    under = F.when(F.col("under.off") < F.col("gap"), F.col("under")).otherwise(nothing)
    best = best.withColumn("under", under)
    share = F.col("under.off") / F.greatest(F.col("under.off") + F.col("over.off"), F.lit(1))
    best = best.withColumn("way", F.when(_chance(F.lit(seed), F.lit("last"), F.col("number")) < share, F.col("over")).otherwise(F.col("under")))
    swapped = F.col("way.earlier")
    return best.select(
        "number",
        "gap",
        F.when(swapped, F.col("cut")).otherwise(F.col("way.row")).alias("added"),
        F.when(swapped, F.col("way.row")).alias("left_out"),
    )


def mix(docs: DataFrame, seed: int = 7, shard_words: int = 10_000_000) -> tuple[DataFrame, DataFrame]:
    """Draw a mix of all documents and write which shard has which documents.

    Returns two tables. The first has one row per input row: row (its number), doc_id,
    size, source_size and target (its source's). The second is read from the written shards and has one row for each time that
    a document is taken: row, doc_id, words, shard, and place, by which each shard is sorted. Documents are taken whole.

    A shard has about ``shard_words`` words. Null and wordless texts are never taken. A null source is a
    source. Rows with equal ids are taken separately. The same rows and seed give the same mix. An empty table gives two empty ones.
    """
    key = F.xxhash64("doc_id", F.lit(seed))
    sizes = staged(docs.select("doc_id", "source", word_count("text").alias("size")), "mixing")
    sources = staged(source_targets(sizes), "mixing")
    order = [F.col("source").asc_nulls_last(), key, F.col("doc_id"), F.col("size")]
    rows = running_totals(sizes.withColumn("one", F.lit(1)), order, {"before": "size", "row": "one"}, "mixing")
    rows = staged(rows.join(sources.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))), "mixing")

    total = sources.agg(F.sum("source_size")).first()[0] or 0
    levels = max(0, math.ceil(math.log2(max(1, total) / shard_words)))
    block = max(1, total // (_BLOCKS << levels))
    quota = F.round("target").cast("bigint")
    quotas = staged(sources.select("number", F.ceil(quota / block).alias("blocks")).where("blocks > 0"), "mixing")
    shards = split_blocks(quotas, levels, seed)
    blocks = shards.select(
        "number", "shard", F.explode(F.sequence("first_block", F.col("first_block") + F.col("n_blocks") - 1)).alias("block")
    )

    last = staged(_last_documents(rows, quota, seed), "mixing")
    taken = rows.where("size > 0").join(sent_if_small(last, _SMALL), "number", "left")
    taken = taken.withColumn("time", F.explode(F.sequence(F.lit(0), F.lit(_REPEATS - 1))))
    start = F.col("time") * F.col("source_size") + F.col("before") - F.col("source_base")
    in_last = F.col("time") == F.floor(quota / F.col("source_size"))
    added = in_last & F.col("row").eqNullSafe(F.col("added"))
    fits = (start + F.col("size") <= quota) & ~(in_last & F.col("row").eqNullSafe(F.col("left_out")))
    taken = taken.withColumn("start", F.when(added, quota - F.col("gap")).otherwise(start)).where(added | fits)
    taken = taken.withColumn("block", F.floor(F.col("start") / block)).join(blocks, ["number", "block"])
    place = F.xxhash64("row", "time", F.lit(seed)).alias("place")
    taken = taken.select("row", "doc_id", F.col("size").alias("words"), "shard", place)
    return rows.select("row", "doc_id", "size", "source_size", "target"), staged(in_shards(taken, 1 << levels), "mixing")


def in_shards(taken: DataFrame, shards: int, shard: str = "shard", place: str = "place") -> DataFrame:
    """Rows dealt out so that each shard lies in one task's file, in its own order."""
    return taken.repartitionById(shards, F.col(shard).cast("int")).sortWithinPartitions(place)


def mix_summary(docs: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words the shards hold of it, repeats counted."""
    rows, taken = mix(docs)
    words = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(words, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken")
    )


def mixed_documents(docs: DataFrame, shard_words: int = 10_000_000) -> DataFrame:
    """The documents of the mix, in all their columns and as often as they are taken, shard by shard in each one's order.

    Ids must differ. Documents without an id cannot be told apart, so they are no part of the mix and stay once each.
    """
    own, shard, place = unused_names(docs, "mixed_id", "mixed_shard", "mixed_place")
    taken = mix(docs.where("doc_id is not null"), shard_words=shard_words)[1]
    shards = (taken.agg(F.max("shard")).first()[0] or 0) + 1
    taken = taken.select(F.col("doc_id").alias(own), F.col("shard").alias(shard), F.col("place").alias(place))
    out = in_shards(docs.join(taken, F.col("doc_id") == F.col(own)), shards, shard, place)
    return out.select(docs.columns).unionByName(docs.where("doc_id is null"))
