"""Declared schemas.  Nothing in viewtide infers a schema from data."""

from pyspark.sql import types as T

STR = T.StringType()
STR_MAP = T.MapType(T.StringType(), T.StringType(), True)

EVENT = T.StructType(
    [
        T.StructField("name", STR),
        T.StructField("properties", STR_MAP),
        T.StructField("timestamp", STR),
    ]
)

# One JSON envelope as a sender writes it: one visit's context and its events.
ENVELOPE = T.StructType(
    [
        T.StructField("account", STR),
        T.StructField("events", T.ArrayType(EVENT, True)),
        T.StructField("context", STR_MAP),
    ]
)

# Raw topic records, as a Kafka source delivers them.
RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", STR),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
    ]
)

RECORD_COORDINATES = ["topic", "partition", "offset"]
EVENT_COORDINATES = RECORD_COORDINATES + ["event_index"]

# Replay dumps of envelopes that a collector already decoded.
TYPED_ENVELOPE = T.StructType(
    [
        T.StructField("record_key", STR),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("source_file", STR),
        T.StructField("account", STR),
        T.StructField("events", T.ArrayType(EVENT, True)),
        T.StructField("context", STR_MAP),
    ]
)

# Context keys that are repeated on every event of an envelope, as
# (output column, context key).  The address key is all lower case.
CONTEXT_FIELDS = [
    ("userAgent", "userAgent"),
    ("ipaddress", "ipaddress"),
    ("visitorId", "visitorId"),
    ("userId", "userId"),
    ("referer", "referer"),
]
SERVER_TIMESTAMP_KEY = "serverTimestamp"

# Event property keys the statistics read, as (output column, property key).
PROPERTY_FIELDS = [
    ("pageName", "pageName"),
    ("siteSections", "siteSections"),
    ("coreProductView", "core:productView"),
    ("category", "category"),
    ("subCategory", "subCategory"),
    ("genre", "genre"),
    ("genreId", "genreId"),
    ("products", "products"),
]

# The sixteen fields of a flat event, in their record order.
FLAT_EVENT_FIELDS = [
    "userAgent",
    "ipaddress",
    "serverTimestamp",
    "pageName",
    "userId",
    "visitorId",
    "siteSections",
    "coreProductView",
    "category",
    "subCategory",
    "genre",
    "genreId",
    "products",
    "host",
    "genreIdDetail",
    "referer",
]

# Archived flat events: every field a string except the write time.
ARCHIVED_EVENT = T.StructType(
    [
        T.StructField(name, T.LongType() if name == "serverTimestamp" else STR)
        for name in sorted(FLAT_EVENT_FIELDS)
    ]
)
ARCHIVE_IDENTITY = [n for n in sorted(FLAT_EVENT_FIELDS) if n != "serverTimestamp"]

STAT_KEYS = ["genreId", "genre", "products"]
GENRE_KEYS = ["genreId", "genre"]
