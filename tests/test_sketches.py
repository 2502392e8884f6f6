"""Approximate distinct counts are within tolerance of the exact counts."""

from __future__ import annotations

from pytest import approx

from clickloom.operators.tags import count_rows_per_token
from clickloom.queries.inputs import load_combined_logs, bucketed, load_training_log
from clickloom.queries.sketches import approx_category_growth, approx_feature_sizes
from clickloom.settings import CATEGORIES, RATE_PAIRS


def test_feature_sizes(spark, odd_dir):
    df = bucketed(load_combined_logs(spark, odd_dir))
    log_pdf = df.toPandas()
    exact_counts = {column: log_pdf[column].nunique() for column in CATEGORIES}
    exact_counts |= {
        pair.name: log_pdf.groupby([pair.src, pair.dest]).ngroups for pair in RATE_PAIRS
    }
    exact_counts["user_tags"] = count_rows_per_token(df).count()
    assert dict(approx_feature_sizes(spark, odd_dir).collect()) == approx(
        exact_counts, rel=0.03
    )


def test_category_growth(spark, odd_dir):
    log_pdf = load_training_log(spark, odd_dir).toPandas()
    dates = log_pdf["time"].astype("datetime64[s]").dt.date
    growth = approx_category_growth(spark, odd_dir).collect()
    assert len(growth) == dates.nunique() * len(CATEGORIES)
    for row in growth:
        values = log_pdf[row.column_name]
        assert row.n_rows == (dates == row.log_date).sum()
        assert row.day_values == approx(
            values[dates == row.log_date].nunique(), rel=0.03
        )
        assert row.total_values == approx(
            values[dates <= row.log_date].nunique(), rel=0.03
        )
