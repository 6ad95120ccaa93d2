"""viewtide: clickstream product-view analytics on Spark.

Browsers and apps send JSON envelopes (a visit's context plus a list of
events) to a topic.  viewtide decodes them into a typed event table, counts
product views per genre and product over a trailing hour that ticks every
10 seconds, joins the counts to a product-location file and publishes one
JSON message per located row.  Around that live job sit batch reports,
monitoring of the raw topic, compaction of an older archive and a few
models, all written as DataFrame transforms that serve batch and
Structured Streaming alike.
"""

__version__ = "0.1.0"
