"""Deterministic sampling and train/test splits, using hash-based uniform random draws."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from cartcast.functions.draws import SEED, deterministic_uniform
from cartcast.schema import PAIR_KEYS

TEST_FRACTION = 0.2
DRAW_HISTOGRAM_BINS = 65_536


def sample_fraction(df: DataFrame, fraction: float, seed: int = SEED) -> DataFrame:
    """Keep each row with the given probability. Duplicate rows are sampled independently."""
    draw = deterministic_uniform("sample", [*df.columns, "_copy"], seed)
    return _with_duplicate_index(df).filter(draw < fraction).drop("_copy")


def _with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``_copy`` to distinguish duplicates, by Parquet file position or else with a shuffle."""
    try:
        file_metadata = df.metadataColumn("_metadata")
        return df.withColumn(
            "_copy", F.struct(file_metadata.file_name, file_metadata.row_index)
        )
    except AnalysisException:
        duplicates_window = Window.partitionBy(*df.columns).orderBy(*df.columns)
        return df.withColumn("_copy", F.row_number().over(duplicates_window))


def sample_n_rows(
    df: DataFrame, keys: Sequence[str], n: int, seed: int = SEED
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all rows if there are fewer."""
    return df.orderBy(deterministic_uniform("pick", keys, seed), *keys).limit(n)


def is_kept_by_downsampling(negative_fraction: float, seed: int = SEED) -> Column:
    """Return true for every positive pair, and for each negative one with the given probability."""
    return (F.col("label") == 1) | (
        deterministic_uniform("balance", PAIR_KEYS, seed) < negative_fraction
    )


def balance_classes(
    pairs: DataFrame, negative_fraction: float, seed: int = SEED
) -> DataFrame:
    """Keep all positive pairs and downsample the negative ones to the given fraction."""
    return pairs.filter(is_kept_by_downsampling(negative_fraction, seed))


def get_train_set(split_df: DataFrame) -> DataFrame:
    """Return the training rows of a split."""
    return split_df.filter(F.col("side") == "train")


def get_test_set(split_df: DataFrame) -> DataFrame:
    """Return the test rows of a split."""
    return split_df.filter(F.col("side") == "test")


def random_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``: 'test' with the given probability, else 'train'. Equal keys share a side."""
    return _with_split_side(df, is_held_out(keys, test_fraction, seed))


def is_held_out(
    keys: Sequence[str], test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Return true for the rows that ``random_split`` assigns to the test set."""
    return deterministic_uniform("split", keys, seed) < test_fraction


def exact_split(
    df: DataFrame,
    keys: Sequence[str],
    by_label: bool,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``side``, with exactly the given fraction in 'test', stratified if ``by_label`` is set.

    The test rows are those with the lowest draws, so only the cutoff needs to be found.
    ``keys`` must be unique. The input is scanned three times, so pass a materialized table.
    """
    split_df, _ = exact_split_with_train_count(df, keys, by_label, test_fraction, seed)
    return split_df


def exact_split_with_train_count(
    df: DataFrame,
    keys: Sequence[str],
    by_label: bool,
    test_fraction: float = TEST_FRACTION,
    seed: int = SEED,
) -> tuple[DataFrame, int | None]:
    """Return an ``exact_split`` and its training row count, which needs no extra pass.

    The count is None if a stratum is missing or too small to have a test row.
    """
    stratum = F.col("label").eqNullSafe(1) & F.lit(by_label)
    sort_key = F.struct(deterministic_uniform("split", keys, seed).alias("draw"), *keys)
    sort_keys_df = df.select(stratum.alias("stratum"), sort_key.alias("ticket"))
    sort_key_type = sort_keys_df.schema["ticket"].dataType

    is_test = F.lit(False)
    cutoffs = _find_test_cutoffs(sort_keys_df, test_fraction)
    for stratum_value, cutoff, _ in cutoffs:
        cutoff_key = F.struct(*map(F.lit, cutoff)).cast(sort_key_type)
        is_test |= (stratum == stratum_value) & (sort_key <= cutoff_key)
    has_all_strata = len(cutoffs) == (2 if by_label else 1)
    return _with_split_side(df, is_test), (
        sum(row.train_rows for row in cutoffs) if has_all_strata else None
    )


def _find_test_cutoffs(sort_keys_df: DataFrame, test_fraction: float) -> list[Row]:
    """Return each stratum's highest test set sort key and its training row count.

    A histogram of the draws identifies the narrow bin that contains the cutoff, so only the rows
    in that bin are sorted.
    """
    binned = sort_keys_df.withColumn(
        "range", F.floor(F.col("ticket.draw") * DRAW_HISTOGRAM_BINS)
    )
    stratum_window = Window.partitionBy("stratum")
    test_count = F.floor(F.sum("count").over(stratum_window) * test_fraction + 0.5)
    preceding_count = F.sum("count").over(stratum_window.orderBy("range")) - F.col(
        "count"
    )
    cutoff_bins = (
        binned.groupBy("stratum", "range")
        .count()
        .withColumns(
            {
                "places": test_count - preceding_count,
                "train_rows": F.sum("count").over(stratum_window) - test_count,
            }
        )
        .filter(F.col("places").between(1, F.col("count")))
    )
    return (
        binned.join(
            F.broadcast(cutoff_bins), ["stratum", "range"]
        )  # Small: at most two rows
        .withColumn("place", F.row_number().over(stratum_window.orderBy("ticket")))
        .filter(F.col("place") == F.col("places"))
        .select("stratum", "ticket", "train_rows")
        .collect()
    )


def _with_split_side(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("side", F.when(is_test, "test").otherwise("train"))
