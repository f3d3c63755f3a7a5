import random
from itertools import pairwise

from pyspark.sql import functions as F

from tallyloom.llm import linking
from tallyloom.llm.linking import Matcher, find_bucket_components, stars
from tallyloom.session import create_local_df
from tests.llm.corpus import reference_connected_components


def test_converts_chains_and_hubs_to_star_graphs(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(chain),
        *[(500, spoke) for spoke in range(100, 200)],
        (700, 701),
        (700, 701),
    ]
    edges_df = create_local_df(
        spark, [sorted(edge, reverse=True) for edge in edges], "high bigint, low bigint"
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(map(tuple, stars(edges_df).collect())) == sorted(
        item for item in expected.items() if item[0] != item[1]
    )


def test_skips_comparisons_within_a_component(spark, monkeypatch):
    """The bucket's first leader matches nothing, and the remaining members form two separate components."""
    monkeypatch.setattr(linking, "COMPARISONS_PER_MEMBER", 50)
    label = F.when(F.col("id") == 0, -1).otherwise(F.col("id") % 2)
    items = spark.range(2_001).select(
        "id", label.alias("summary"), label.alias("content")
    )
    pair_counts = []
    original_verified = Matcher.verified

    def verified_spy(matcher, pairs):
        pair_counts.append(pairs.count())
        return original_verified(matcher, pairs)

    monkeypatch.setattr(Matcher, "verified", verified_spy)
    members = items.select("id", F.lit(7).alias("bucket"), F.col("id").alias("rank"))
    components = find_bucket_components(
        members,
        Matcher(
            items, lambda left, right: left == right, lambda left, right: left == right
        ),
    )
    assert dict(components.groupBy("low").count().collect()) == {1: 999, 2: 999}
    assert sum(pair_counts) <= 4 * 2_001
