"""Incrementally update category dictionaries, tag counts and rate tables.

A merge reads only the new batch and the stored table. The batch ID is committed with its rows, so
replays and retries are idempotent. Each ``merge`` returns whether the batch was new.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.values import is_labelled
from clickloom.operators.dictionary import FIRST_SEEN_COLUMNS, count_column_values
from clickloom.operators.rates import attach_parent_stats, pair_count_aggs
from clickloom.operators.tags import index_tokens, count_rows_per_token
from clickloom.plans.ranking import add_row_index
from clickloom.plans.reshape import VALUE_KEY, literal_map
from clickloom.plans.scratch import materialize
from clickloom.plans.together import run_concurrently
from clickloom.settings import CATEGORIES, RatePair
from clickloom.sources.versions import IncrementalTable


class _MergedTable:
    """Base class for keyed tables that track which batches have been merged."""

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]) -> None:
        self.table = IncrementalTable(spark, root, keys)

    def deliveries(self) -> list:
        """Return the IDs of the merged batches, oldest first."""
        return self.table.progress().get("deliveries", [])

    def _beside_stored(self, batch_df: DataFrame, *columns: str) -> DataFrame:
        """Left join the stored values as ``stored_<column>``, which is null for new keys."""
        if not self.deliveries():
            return batch_df.withColumns(
                {f"stored_{column}": F.lit(None) for column in columns}
            )
        stored_columns = (F.col(column).alias(f"stored_{column}") for column in columns)
        stored_df = self.table.read().select(*self.table.keys, *stored_columns)
        return batch_df.join(stored_df, self.table.keys, "left")

    def _store(self, updates_df: DataFrame, batch_id, **progress) -> None:
        self.table.add(
            updates_df, deliveries=[*self.deliveries(), batch_id], **progress
        )


def _add_stored_count(column: str) -> Column:
    return (F.col(column) + F.coalesce(f"stored_{column}", F.lit(0))).alias(column)


class DictionaryStore(_MergedTable):
    """Category dictionary whose codes never change once assigned."""

    def __init__(
        self, spark: SparkSession, root: str, columns: Sequence[str] = CATEGORIES
    ) -> None:
        super().__init__(spark, root, VALUE_KEY)
        self.columns = columns

    def merge(self, df: DataFrame, load: int) -> bool:
        """Upsert value counts from cleaned impressions, assigning new values the next codes."""
        if load in self.deliveries():
            return False
        batch_counts = count_column_values(df, self.columns)
        joined_df = materialize(
            self._beside_stored(
                batch_counts, "code", "first_load", "last_load", "n_rows"
            )
        )
        is_new = F.isnull("stored_code")
        new_values = add_row_index(
            joined_df.where(is_new), FIRST_SEEN_COLUMNS, "arrival", within="column_name"
        )

        sizes = dict.fromkeys(self.columns, 0) | self.table.progress().get("sizes", {})
        next_code = literal_map(sizes)[F.col("column_name")] + F.col("arrival")
        updates_df = new_values.frame.unionByName(
            joined_df.where(~is_new), allowMissingColumns=True
        ).select(
            *VALUE_KEY,
            F.coalesce("stored_code", next_code).cast("int").alias("code"),
            F.least("stored_first_load", F.lit(load)).alias("first_load"),
            F.greatest("stored_last_load", F.lit(load)).alias("last_load"),
            _add_stored_count("n_rows"),
        )
        self._store(
            updates_df,
            load,
            sizes={name: n + new_values.sizes[name] for name, n in sizes.items()},
        )
        return True

    def read(self) -> DataFrame:
        """Return each value with its code, first and last load, and row count."""
        return self.table.read()


class TagCountStore(_MergedTable):
    """Impression counts per token. Rare tokens are kept, as they may become common."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, ["token"])

    def merge(self, df: DataFrame, batch_id: str) -> bool:
        """Add the token counts of an impression log to the stored totals."""
        if batch_id in self.deliveries():
            return False
        counts = self._beside_stored(count_rows_per_token(df), "n_rows")
        self._store(counts.select("token", _add_stored_count("n_rows")), batch_id)
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the counts that is unaffected by later merges."""
        return self.table.read()


def build_vocabulary_mapping(
    old_counts: DataFrame, new_counts: DataFrame, min_rows: int
) -> DataFrame:
    """Map each token in the new vocabulary to its old and new index, to migrate saved features."""
    old_vocab, new_vocab = run_concurrently(
        new_counts.sparkSession,
        [
            lambda: index_tokens(old_counts, min_rows),
            lambda: index_tokens(new_counts, min_rows),
        ],
    )
    rare_tokens = old_counts.where(F.col("n_rows") < min_rows)
    old_tokens = old_vocab.frame.unionByName(rare_tokens, allowMissingColumns=True)
    return (
        new_vocab.frame.toDF("token", "new_rows", "new_idx")
        .join(old_tokens.toDF("token", "old_rows", "old_idx"), "token", "left")
        .fillna(0, ["old_rows"])
        .select("token", "old_rows", "new_rows", "old_idx", "new_idx")
    )


class PairRateStore(_MergedTable):
    """Pooled click rates for one column pair, updated in daily batches.

    Only counts are stored. Rates are computed on read, because new impressions for a ``src`` value
    change the rate of every pair with that ``src``.
    """

    def __init__(self, spark: SparkSession, root: str, pair: RatePair) -> None:
        super().__init__(spark, root, [pair.src, pair.dest])
        self.pair = pair

    def merge(self, df: DataFrame, batch_date: date) -> bool:
        """Upsert pair counts from one day of cleaned impressions."""
        if batch_date.isoformat() in self.deliveries():
            return False
        batch_counts = (
            df.where(is_labelled())
            .groupBy(*self.table.keys)
            .agg(*pair_count_aggs(), F.lit(1).cast("bigint").alias("n_dates"))
        )
        count_columns = ("pair_rows", "pair_clicks", "n_dates")
        updates_df = self._beside_stored(
            batch_counts, *count_columns, "last_date"
        ).select(
            *self.table.keys,
            *map(_add_stored_count, count_columns),
            F.greatest("stored_last_date", F.lit(batch_date)).alias("last_date"),
        )
        self._store(updates_df, batch_date.isoformat())
        return True

    def read(self) -> DataFrame:
        """Return each pair's counts, number of dates, latest date and pooled rate."""
        stored_df = self.table.read()
        return attach_parent_stats(stored_df, [self.pair.src]).frame.select(
            *stored_df.columns, "rate"
        )
