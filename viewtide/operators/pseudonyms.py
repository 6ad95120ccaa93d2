"""Events without personal data, in which one visitor's events can still be linked."""

from __future__ import annotations

import hashlib
import hmac
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from viewtide.functions.urls import http_host

#: Event fields that say nothing about a person.
KEPT_FIELDS = ["pageName", "siteSections", "coreProductView", "category", "subCategory", "genre", "genreId", "products"]
ADDRESS = r"\A([0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3})\.[0-9]{1,3}\z"


def pseudonyms(secret: str) -> Callable[[Column], Column]:
    """A function from ids to their keyed digests (HMAC-SHA-256, lower-case hex); null stays null.

    A Python function, since Spark writes the constants of built-in expressions
    to its plans and event logs, and with them the secret.
    """
    key = secret.encode()

    @F.arrow_udf("string")
    def digest(ids: pa.Array) -> pa.Array:
        coded = ids.dictionary_encode()  # each distinct id of a batch is hashed once
        names = [hmac.new(key, i, hashlib.sha256).hexdigest() for i in coded.dictionary.to_pylist()]
        return pa.array(names, pa.string()).take(coded.indices)

    return lambda column: digest(column.cast("binary"))


def network(address: Column) -> Column:
    """An IPv4 address with its last group set to 0; null for any other text."""
    return F.when(address.rlike(ADDRESS), F.concat(F.regexp_extract(address, ADDRESS, 1), F.lit(".0")))


def pseudonymise(events: DataFrame, secret: str) -> DataFrame:
    """Flat events with pseudonyms for visitor and user, the network for the address and the host for the referer.

    Record coordinates, user agents and full referers are left out, as they could lead back to a person.
    """
    pseudonym = pseudonyms(secret)
    return events.select(
        "arrival_ts", "event_index", pseudonym(F.col("visitorId")).alias("visitor_pseudonym"),
        pseudonym(F.col("userId")).alias("user_pseudonym"), network(F.col("ipaddress")).alias("network"),
        F.lower(http_host(F.col("referer"))).alias("referer_host"), *KEPT_FIELDS,
    )
