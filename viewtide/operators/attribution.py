"""Which outside site brought the visitors that fill their carts.

Every product put into the cart is credited to the visitor's last touch: the
latest record that came from another site.  A crawler can send a large share of
all records, so the last touch is first looked for within a minute of a visitor
and then carried over from one of the visitor's minutes to the next.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window, functions as F

from viewtide.functions.urls import http_host
from viewtide.operators.visits import CART_EVENT
from viewtide.session import materialize

OWN_HOSTS = ("www.shop.example", "m.shop.example")
LOOKBACK = timedelta(hours=24)


def visits_with_touch_or_cart(decoded: DataFrame, own_hosts: Sequence[str] = OWN_HOSTS) -> DataFrame:
    """``arrival_ts, visitorId, touch, carted`` of each distinct record that came from another site or filled a cart.

    ``touch`` holds arrival, coordinates and host of a record from another site, else null;
    ``carted`` lists the product of each cart event.  Corrupt records have neither.
    """
    carts = F.filter("events", lambda e: F.coalesce(e["name"] == CART_EVENT, F.lit(False)))
    carted = F.coalesce(F.transform(carts, lambda e: e["properties"]["products"]), F.array().cast("array<string>"))
    fields = F.struct(F.lower(http_host(F.col("context")["referer"])).alias("host"), F.col("context")["visitorId"].alias("visitorId"),
                      carted.alias("carted"))
    # Filters aren't moved below an explode; below the decoding, they would parse each record many times.
    read = decoded.select("topic", "partition", "offset", "arrival_ts", F.explode(F.array(fields)).alias("visit"))
    visits = read.select("topic", "partition", "offset", "arrival_ts", "visit.*")
    outside = ~F.col("host").isin([h.lower() for h in own_hosts])
    visits = visits.withColumn("host", F.when(outside, F.col("host")))
    # Redelivered copies are equal rows.
    visits = visits.where(F.col("host").isNotNull() | (F.size("carted") > 0)).distinct()
    touch = F.struct("arrival_ts", "topic", "partition", "offset", "host")
    return visits.select("arrival_ts", "visitorId", F.when(F.col("host").isNotNull(), touch).alias("touch"), "carted")


def with_last_touch(visits: DataFrame) -> DataFrame:
    """The visits that filled a cart, with ``touch`` replaced by the visitor's latest one up to the same instant.

    Of touches at one instant the greatest coordinates win.  A visit without a visitor id has only its own touch.
    """
    known = visits.where(F.col("visitorId").isNotNull()).withColumn("minute", F.date_trunc("minute", "arrival_ts"))
    # Rows of the same instant see each other's touches: the window's frame is a range.
    within = Window.partitionBy("visitorId", "minute").orderBy("arrival_ts")
    known = materialize(known.withColumn("touch", F.max("touch").over(within)), "touches")
    earlier = Window.partitionBy("visitorId").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = known.groupBy("visitorId", "minute").agg(F.max("touch").alias("last")).withColumn("before", F.max("last").over(earlier))
    filled = F.size("carted") > 0
    carried = known.where(filled).join(minutes.select("visitorId", "minute", "before"), ["visitorId", "minute"])
    return carried.withColumn("touch", F.coalesce("touch", "before")).select(visits.columns).unionAll(
        visits.where(F.col("visitorId").isNull() & filled))


def cart_referers(decoded: DataFrame, own_hosts: Sequence[str] = OWN_HOSTS, lookback: timedelta = LOOKBACK) -> DataFrame:
    """Per credited host: cart events, distinct visitors and distinct products.

    Cart events without a touch in the ``lookback`` before them count under a null host.
    """
    credited = with_last_touch(materialize(visits_with_touch_or_cart(decoded, own_hosts), "touches"))
    recent = F.col("touch.arrival_ts") >= F.col("arrival_ts") - F.lit(lookback)
    return (
        credited.select(F.when(recent, F.col("touch.host")).alias("host"), "visitorId", F.explode("carted").alias("product"))
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("cart_adds"), F.count_distinct("visitorId").alias("visitors"),
             F.count_distinct("product").alias("products"))
    )
