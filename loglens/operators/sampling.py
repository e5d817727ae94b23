"""Samples of log lines of a fixed size in which busy hosts do not crowd out the others."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.operators.parse import parse_logs, with_host


def host_balanced_sample(lines: DataFrame, size: int = 100, seed: int = 42) -> DataFrame:
    """Draw ``size`` lines per level, each weighing 1 / the number of lines of its host and level.

    Lines that fit no layout are left out, and re-delivered copies count once. Returns ``source, line_no, level, host,
    value, weight``. The same lines and seed give the same sample.

    Every line gets a priority, an exponential draw (hashed from seed, file and line number) divided by its weight. The lowest
    priorities are the lines that drawing one by one without repetition would give. Tasks keep only their
    own lowest ones, and the texts are fetched for the drawn lines alone.
    """
    if size < 0:
        raise ValueError("size must not be negative")
    # Copies have equal texts, so the fields of any of them will do.
    fitting = with_host(parse_logs(lines).where("thread is not null")).groupBy("source", "line_no").agg(
        F.min("level").alias("level"), F.min("host").alias("host")
    )
    numbers = fitting.groupBy(F.col("level").alias("of_level"), F.col("host").alias("of_host")).agg(F.count(F.lit(1)).alias("n"))
    same = (F.col("level") == F.col("of_level")) & F.col("host").eqNullSafe(F.col("of_host"))
    # One row per host and level.
    rows = fitting.join(numbers, same).select("source", "line_no", "level", "host", "n")
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "source", "line_no"), 11) + 0.5) / float(1 << 53)
    rows = rows.withColumn("priority", -F.log(chance) * F.col("n"))
    lowest = Window.partitionBy("level").orderBy("priority", "source", "line_no")
    drawn = rows.withColumn("place", F.row_number().over(lowest)).where(F.col("place") <= size)
    drawn = drawn.select("source", "line_no", "level", "host", (1 / F.col("n")).alias("weight"))
    texts = lines.join(drawn, ["source", "line_no"]).dropDuplicates(["source", "line_no"])
    return texts.select("source", "line_no", "level", "host", "value", "weight")
