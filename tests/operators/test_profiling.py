from math import inf, nan

import numpy as np
import pytest

from tallyloom.operators import ordering, profiling
from tallyloom.session import create_local_df
from tests.support.compare import assert_same_rows


@pytest.fixture(scope="module")
def measures(spark):
    rows = [
        ("a", 1, 0.1, None, 7.0),
        ("a", 2, 0.1, nan, None),
        ("", 3, 0.1, None, None),
        (None, 4, 0.1, None, nan),
    ]
    return create_local_df(
        spark,
        rows,
        "name string, `hg/ha.x` int, constant double, absent double, single double",
    )


def test_describe(measures):
    assert_same_rows(
        profiling.describe(measures),
        [
            (
                "hg/ha.x",
                4,
                2.5,
                float(np.std([1, 2, 3, 4], ddof=1)),
                1.0,
                1.75,
                2.5,
                3.25,
                4.0,
            ),
            ("constant", 4, 0.1, 0.0, 0.1, 0.1, 0.1, 0.1, 0.1),
            ("absent", 0, *[None] * 7),
            ("single", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ],
    )


def test_quantiles_across_many_slices_match_numpy(spark, monkeypatch):
    monkeypatch.setattr(ordering, "MIN_SLICE_ROWS", 10)
    df = spark.range(2000).selectExpr(
        "if(id % 3 = 0, 5, hash(id) / 1e8) AS skewed", "nullif(id % 4, 3) AS few"
    )
    probabilities = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    pdf = df.toPandas()
    for name, quantiles in profiling.exact_quantiles(df, probabilities).items():
        assert quantiles == pytest.approx(
            np.nanquantile(pdf[name], probabilities).tolist(), rel=1e-12
        )


def test_infinite_values_do_not_affect_finite_quantiles(spark):
    df = create_local_df(spark, [(-inf,), (1.0,), (2.0,), (inf,), (inf,)], "x double")
    assert profiling.exact_quantiles(df, [0.25, 0.5, 0.9]) == {"x": [1.0, 2.0, inf]}


def test_correlation_is_null_for_constant_columns_or_too_few_values(measures):
    matrix = profiling.correlation_matrix(measures.repartition(3)).collect()
    assert len(matrix) == 16
    assert [row for row in matrix if row.correlation is not None] == [
        ("hg/ha.x", "hg/ha.x", 4, 1.0)
    ]


def test_exact_and_approximate_distinct_counts_match_at_low_cardinality(measures):
    expected = [
        ("name", 2),
        ("hg/ha.x", 4),
        ("constant", 1),
        ("absent", 0),
        ("single", 1),
    ]
    assert_same_rows(profiling.distinct_counts(measures), expected)
    assert_same_rows(
        profiling.approximate_profile(measures).select(
            "column_name", "distinct_estimate"
        ),
        expected,
    )
