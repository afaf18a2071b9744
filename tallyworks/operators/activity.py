"""What customers and users do over time: sessions, funnels and active buyers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: The steps from signing up to buying, as event types.
FUNNEL = ("signup", "view", "click", "purchase")


def numbered_bursts(minutes: DataFrame, keys: list[str], gap: str) -> DataFrame:
    """``minutes`` with ``_burst``: rows of one key that follow each other by at most ``gap`` share a number.

    ``minutes`` has one row per key and ``_minute``, with the times of its ``_first`` and ``_last`` event; ``gap`` is a minute or more.  So a
    key with any number of events is put in order by at most one row a minute.
    """
    by_time = Window.partitionBy(*keys).orderBy("_minute")
    apart = F.col("_first") > F.lag("_last").over(by_time) + F.expr(f"INTERVAL {gap}")
    return minutes.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("_burst", F.sum("_apart").over(by_time))


def user_sessions(events: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Visits of each user in ``events`` (user_id, ts, event_type, value).

    A session ends when the user does nothing for longer than ``gap``; an event exactly ``gap`` later still belongs to it.  One row
    per session: ``user_id, started_at, ended_at, events, purchases`` and ``purchase_value``.  Events without a user or a time are left out.
    """
    bought = F.col("event_type") == "purchase"
    minutes = events.dropna(subset=["user_id", "ts"]).groupBy("user_id", F.date_trunc("minute", "ts").alias("_minute")).agg(
        F.min("ts").alias("_first"), F.max("ts").alias("_last"), F.count(F.lit(1)).alias("_events"),
        F.count_if(bought).alias("_purchases"), F.sum(F.when(bought, F.col("value")).cast("decimal(18,4)")).alias("_value"),
    )
    sessions = numbered_bursts(minutes, ["user_id"], gap).groupBy("user_id", "_burst").agg(
        F.min("_first").alias("started_at"), F.max("_last").alias("ended_at"), F.sum("_events").alias("events"),
        F.sum("_purchases").alias("purchases"), F.coalesce(F.sum("_value").cast("double"), F.lit(0.0)).alias("purchase_value"),
    )
    return sessions.drop("_burst")


def purchase_funnel(events: DataFrame, steps: tuple[str, ...] = FUNNEL) -> DataFrame:
    """How far each user of ``events`` (user_id, ts, event_type) gets through ``steps`` in order.

    A step counts with its first event later than the step before.  One row per user with the first step: ``user_id``, ``steps_reached`` and the
    time of each step, ``<step>_at``.  Each step is one join and one aggregate, so a user's events are never gathered.
    """
    known = events.select("user_id", "ts", "event_type").dropna()
    reached = known.where(F.col("event_type") == steps[0]).groupBy("user_id").agg(F.min("ts").alias(f"{steps[0]}_at"))
    for before, step in zip(steps, steps[1:], strict=False):
        later = known.where(F.col("event_type") == step).join(reached.select("user_id", F.col(f"{before}_at").alias("_before")), "user_id")
        first = later.where(F.col("ts") > F.col("_before")).groupBy("user_id").agg(F.min("ts").alias(f"{step}_at"))
        reached = reached.join(first, "user_id", "left")
    times = [f"{step}_at" for step in steps]
    return reached.select("user_id", sum(F.col(time).isNotNull().cast("int") for time in times).alias("steps_reached"), *times)


def rolling_active_customers(completed: DataFrame, days: int = 90) -> DataFrame:
    """``day, active_customers``: distinct buyers of the last ``days`` days, for every day from the first to the last completed order.

    A purchase keeps its customer active until the next one or for ``days`` days, whichever ends first.  These spans do not
    overlap, so customers are counted by adding one where a span starts and taking one off where it ends: exact, and one row a day in the end.
    """
    bought = completed.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).select("customer_id", "order_date").distinct()
    following = F.lead("order_date").over(Window.partitionBy("customer_id").orderBy("order_date"))
    spans = bought.select("order_date", F.least(F.coalesce(following, F.date_add("order_date", days)), F.date_add("order_date", days)).alias("_end"))
    changes = (
        spans.select(F.col("order_date").alias("day"), F.lit(1).alias("_change")).unionByName(spans.select(F.col("_end").alias("day"), F.lit(-1).alias("_change")))
        .groupBy("day").agg(F.sum("_change").alias("_change"))
    )
    bounds = bought.agg(F.min("order_date").alias("_from"), F.max("order_date").alias("_to")).where(F.col("_from").isNotNull())
    calendar = bounds.select(F.explode(F.sequence("_from", "_to")).alias("day"))
    # One row per calendar day: a bounded, single-task running sum.
    running = F.sum(F.coalesce("_change", F.lit(0))).over(Window.orderBy("day"))
    return calendar.join(changes, "day", "left").select("day", running.alias("active_customers"))
