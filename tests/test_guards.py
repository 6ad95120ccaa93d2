"""The size check behind broadcasts."""

from viewtide.operators.joins import bounded_broadcast
from viewtide.session import materialize


def _hinted(df) -> bool:
    return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()


def test_broadcast_only_under_the_bound(spark):
    dim = materialize(spark.createDataFrame([("p1", "a"), ("p2", "b"), ("p3", "c")], "product string, location string"))
    assert _hinted(bounded_broadcast(dim, max_bytes=1 << 20))
    assert not _hinted(bounded_broadcast(dim, max_bytes=1))
