import pytest

from postlens.operators import lookups


@pytest.fixture
def beyond_broadcast(spark, monkeypatch):
    """Lower the broadcast thresholds so that tiny tables use the same join strategies as large ones."""
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 2)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
