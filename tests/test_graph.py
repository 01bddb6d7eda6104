"""Connected components on graphs with a known answer."""

from __future__ import annotations

from probelake.operators.graph import connected_components


def test_long_chain_and_separate_groups(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1001), (1001, 1000), (1002, 1001), (2000, 2000), (None, 5)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(301)}, 1000: 1000, 1001: 1000, 1002: 1000, 2000: 2000}


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).collect() == []
