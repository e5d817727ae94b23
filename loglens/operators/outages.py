"""Periods in which incidents of several hosts are open at the same time, found by a sweep over time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.operators.ranking import running_sums


def outages(incidents: DataFrame, min_hosts: int = 2) -> DataFrame:
    """The longest stretches of time in which incidents of at least ``min_hosts`` hosts are open at every instant.

    ``incidents`` has host, started_at and ended_at; both ends belong to an incident, and those of one host do not
    overlap. Returns ``started_at, ended_at, peak_hosts, n_hosts, n_incidents``.

    Starts and ends are put in one order over all tasks, and running sums tell how many incidents are open. An outage begins
    where the number reaches ``min_hosts`` and ends where it falls below. The sums of outages begun and ended so far also tell
    each incident the first and last outage that it meets, so incidents are never compared with each other.
    """
    if min_hosts < 1:
        raise ValueError("min_hosts must be at least 1")
    ends = F.array(
        F.struct(F.col("started_at").alias("at"), F.lit(0).alias("end")), F.struct(F.col("ended_at").alias("at"), F.lit(1).alias("end"))
    )
    rows = incidents.select("host", "started_at", F.explode(ends).alias("of")).select("host", "started_at", "of.*")
    # At one instant all starts come before all ends, as an incident still is open when it ends.
    order = [F.col("at"), F.col("end"), F.col("host"), F.col("started_at")]
    is_end = F.col("end") == 1
    rows = running_sums(rows, order, {"open": 1 - 2 * F.col("end")})
    rows = rows.withColumn("begins", ~is_end & (F.col("open") == min_hosts - 1)).withColumn("stops", is_end & (F.col("open") == min_hosts))
    rows = running_sums(rows, order, {"begun": F.col("begins").cast("int"), "stopped": F.col("stops").cast("int")})

    # Outages are numbered from 0. An incident meets those that had not stopped when it started and had begun when it ended.
    met = rows.groupBy("host", "started_at").agg(
        F.min(F.when(~is_end, F.col("stopped"))).alias("first"), F.max(F.when(is_end, F.col("begun") - 1)).alias("last")
    )
    met = met.where("first <= last").select("host", F.explode(F.sequence("first", "last")).alias("outage"))
    # A null host is a host, which a struct keeps from being skipped.
    met = met.groupBy("outage").agg(F.count_distinct(F.struct("host")).alias("n_hosts"), F.count(F.lit(1)).alias("n_incidents"))

    number = F.when(F.col("begins"), F.col("begun")).when(is_end, F.col("stopped")).otherwise(F.col("begun") - 1)
    spans = rows.where(F.col("begins") | F.col("stops") | (~is_end & (F.col("open") >= min_hosts))).groupBy(number.alias("outage")).agg(
        F.min(F.when(F.col("begins"), F.col("at"))).alias("started_at"),
        F.max(F.when(F.col("stops"), F.col("at"))).alias("ended_at"),
        F.max(F.when(~is_end, F.col("open") + 1)).alias("peak_hosts"),
    )
    return spans.join(met, "outage").select("started_at", "ended_at", "peak_hosts", "n_hosts", "n_incidents")
