"""The fixed texts that log messages are made of, learned from the messages themselves.

A statement in a program writes the same words in the same places again and again,
and its values differ. At least a third of a message's words are taken to be the statement's. Those are its most common ones, each
counted in its place. Any other word belongs to the statement if it is at least half as common, and is a value
otherwise. This is judged for every message apart, so rare statements are found beside frequent ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.operators.parse import dedupe_lines, parse_logs
from loglens.operators.ranking import checkpointed

ANY = "<*>"


def _candidates(messages: DataFrame, min_lines: int, least_share: float) -> DataFrame:
    """Templates (``tokens``, with ANY for values) that at least ``min_lines`` messages suggest."""
    total = messages.agg(F.sum("n")).first()[0] or 0
    places = messages.withColumn("id", F.monotonically_increasing_id()).select(
        "id", "n", F.size("tokens").alias("size"), F.posexplode("tokens").alias("at", "token")
    )
    common = places.where(F.col("token") != ANY).groupBy("size", "at", "token").agg(F.sum("n").alias("seen"))
    common = common.where(F.col("seen") >= max(min_lines, least_share * total))
    # At most 1 / least_share words for each place of a message of mean length, so every task can hold them.
    known = places.join(F.broadcast(common), ["size", "at", "token"]).groupBy("id", "size", "n")
    known = known.agg(F.sort_array(F.collect_list(F.struct("seen", "at", "token")), asc=False).alias("words"))
    usual = F.get("words", F.ceil(F.col("size") / 3).cast("int") - 1)["seen"]
    fixed = F.map_from_entries(
        F.transform(F.filter("words", lambda w: 2 * w["seen"] >= F.col("usual")), lambda w: F.struct(w["at"], w["token"]))
    )
    tokens = F.transform(
        F.sequence(F.lit(0), F.col("size") - 1), lambda i: F.coalesce(F.try_element_at("fixed", i), F.lit(ANY))
    )
    found = known.withColumn("usual", usual).where("usual is not null").withColumn("fixed", fixed)
    return found.groupBy(tokens.alias("tokens")).agg(F.sum("n").alias("n")).where(F.col("n") >= min_lines).select("tokens")


def _by_size(templates: DataFrame) -> DataFrame:
    """All templates of a length in one row."""
    return templates.groupBy(F.size("tokens").alias("size")).agg(F.collect_list("tokens").alias("templates"))


def _best_fit(tokens: Column, templates: Column) -> Column:
    """The template with most fixed words that ``tokens`` fit, the first in code point order among equals; else only ANY."""
    fitting = F.filter(templates, lambda t: F.forall(F.zip_with(t, tokens, lambda a, b: (a == ANY) | (a == b)), lambda same: same))
    rated = F.transform(
        fitting,
        lambda t: F.struct(F.size(F.filter(t, lambda w: w == ANY)).alias("values"), F.array_join(t, " ").alias("template")),
    )
    return F.coalesce(F.array_min(rated)["template"], F.array_join(F.transform(tokens, lambda _: F.lit(ANY)), " "))


def message_templates(lines: DataFrame, min_lines: int = 10, least_share: float = 5e-5) -> DataFrame:
    """The templates of all messages in the regular layout: ``template, n``.

    A template is a list of words between spaces, of which ``<*>`` stands for any one. Each message counts for the fitting
    template with most fixed words, the first in code point order among equals. Those with fixed words have at least
    ``min_lines`` messages; messages that fit none of them count for a template of their length without fixed words. An empty
    message has the empty template. Re-delivered copies count once. Words that are in their place in less than ``least_share`` of
    all messages are taken for values.
    """
    if min_lines < 1 or not 0 < least_share <= 1:
        raise ValueError("min_lines must be positive and least_share between 0 and 1")
    parsed = parse_logs(dedupe_lines(lines), on_malformed="keep").where(F.col("message").isNotNull())
    tokens = F.filter(F.split("message", " "), lambda w: w != "")
    messages = checkpointed(parsed.groupBy(tokens.alias("tokens")).agg(F.count(F.lit(1)).alias("n")))
    templates = checkpointed(_candidates(messages, min_lines, least_share))

    # Words that no template fixes in their place cannot decide what fits. Without them few different messages are left.
    fixed = templates.select(F.size("tokens").alias("size"), F.posexplode("tokens").alias("at", "word")).distinct()
    fixed = fixed.where(F.col("word") != ANY).groupBy("size").agg(F.collect_set(F.struct("at", "word")).alias("fixed"))
    reduced = F.transform("tokens", lambda w, i: F.when(F.array_contains("fixed", F.struct(i.alias("at"), w.alias("word"))), w).otherwise(ANY))
    sized = messages.withColumn("size", F.size("tokens")).join(fixed, "size", "left")
    forms = checkpointed(sized.groupBy(reduced.alias("tokens")).agg(F.sum("n").alias("n")).withColumn("size", F.size("tokens")))

    while True:
        best = _best_fit(F.col("tokens"), F.coalesce("templates", F.array().cast("array<array<string>>")))
        counts = forms.join(_by_size(templates), "size", "left").groupBy(best.alias("template")).agg(F.sum("n").alias("n"))
        counts = checkpointed(counts)
        # Messages may prefer other templates than the one they suggested. What is left with too few goes, and its messages move on.
        enough = counts.where(F.col("n") >= min_lines).select("template")
        kept = checkpointed(templates.join(enough, F.array_join("tokens", " ") == F.col("template"), "left_semi"))
        if kept.count() == templates.count():
            return counts
        templates = kept
