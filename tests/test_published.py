"""Published results: read by name, replaced together, untouched by a failed publication."""

from __future__ import annotations

import tempfile

import pytest

from trellis.sources.published import publish, published, register_published


def test_publications_replace_each_other_as_a_whole(spark):
    store = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    assert published(spark, store) == {}
    publish(spark, {"days": spark.range(3), "none": spark.range(0)}, store)
    with pytest.raises(Exception, match="made up"):
        publish(spark, {"days": spark.range(9), "none": spark.range(1).selectExpr("raise_error('made up') as id")}, store)
    later = spark.newSession()
    assert {name: df.count() for name, df in published(later, store).items()} == {"days": 3, "none": 0}
    publish(spark, {"days": spark.range(5)}, store)
    assert register_published(later, store) == ["days"]
    assert later.sql("select count(*) from days").first()[0] == 5
