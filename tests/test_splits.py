"""Matrix entries are written per split, avoiding the sort that a partitioned write requires."""

from __future__ import annotations

import pytest
from clickloom.plans.reshape import create_local_df
from clickloom.settings import FeatureSpec
from clickloom.sources.tables import write_splits

SPEC = FeatureSpec(categories=("os",), min_tag_rows=20)


def test_write_splits_allows_empty_split_and_rejects_overwrite(spark, tmp_path):
    df = create_local_df(spark, [(1, -1), (2, None)], "row_no int, label int")
    stored_df = write_splits(df, f"{tmp_path}/t")
    assert sorted(stored_df.collect()) == [(1, -1, "score"), (2, None, "score")]
    with pytest.raises(FileExistsError):
        write_splits(df, f"{tmp_path}/t")
