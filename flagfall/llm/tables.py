"""Shared DataFrame helpers for checkpointing, deduplication by id, and skew-resistant joins."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, pmod, to_json, xxhash64

from flagfall.operators.joins import MAX_BROADCAST_ROWS
from flagfall.session import checkpoint_df, setting
from flagfall.sources import filesystem


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settled(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and clean up its upstream shuffle files."""
    with setting(
        df.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        return checkpoint_df(df.select("*"))


def load_or_build_table(
    spark: SparkSession, folder: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the Parquet table in ``folder``, building and writing it first if no earlier run completed it.

    Each attempt writes to its own subfolder, so partial output from a failed run is never read and cannot block a retry.
    """
    attempts = [
        f"{folder}/{name}"
        for name in filesystem.list_names(spark, folder)
        if name.startswith("attempt_")
    ]
    path = next(
        (
            path
            for path in [folder, *attempts]
            if filesystem.exists(spark, f"{path}/_SUCCESS")
        ),
        None,
    )
    if path is None:
        path = f"{folder}/attempt_{len(attempts) + 1}"
        build().write.parquet(path)
    return spark.read.parquet(filesystem.literal_path(path))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each struct field as a top-level column, replacing any column with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def deduplicate_by_id(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Drop rows with a null id and keep the first row per id, in descending order of ``order_cols``.

    A hash of the full row breaks ties, so the result is deterministic across recomputation and retries.
    The duplicate check shuffles only the ids. In the usual case of no duplicates, the full rows are not shuffled.
    """
    df = df.filter(col(id_col).isNotNull())
    if df.groupBy(col(id_col).alias("id")).count().filter("count > 1").isEmpty():
        return df
    rank_col = unique_column_name(df, "place")
    row_number = F.row_number().over(
        Window.partitionBy(id_col).orderBy(*map(desc, order_cols), rank_col)
    )
    hashed = df.withColumn(rank_col, xxhash64(to_json(F.struct("*"))))
    return (
        hashed.withColumn(rank_col, row_number)
        .filter(col(rank_col) == 1)
        .drop(rank_col)
    )


def _with_salt(df: DataFrame, salt_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(*salt_cols), shuffle_partitions(df.sparkSession))
    )


def with_group_totals(
    df: DataFrame,
    group_keys: Sequence[str],
    salt_cols: Sequence[str],
    **aggs: tuple[Callable, Column | str],
) -> DataFrame:
    """Add per-group ``F.min``, ``F.max`` or ``F.sum`` aggregates to each row, like a skew-resistant window function.

    Groups are salted by ``salt_cols`` and pre-aggregated, so the window sees at most one row per group and salt.
    ``df`` is read twice, and its group keys must not be null.
    """
    salted = _with_salt(df, salt_cols)
    partials = salted.groupBy(*group_keys, "salt").agg(
        *(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items())
    )
    window = Window.partitionBy(*group_keys)
    totals = partials.withColumns(
        {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
    )
    return salted.join(totals.hint("merge"), [*group_keys, "salt"]).drop("salt")


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join a skewed DataFrame to a lookup table, replicating each lookup row once per salt in use for its key."""
    salted = _with_salt(df, salt_cols)
    replicated_lookup = (
        salted.select(*join_keys, "salt")
        .distinct()
        .join(lookup.hint("merge"), list(join_keys))
    )
    return salted.join(replicated_lookup.hint("merge"), [*join_keys, "salt"], how).drop(
        "salt"
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow, checkpointed lookup table: broadcast it if small enough, otherwise use a salted join."""
    if lookup.count() <= MAX_BROADCAST_ROWS:
        return df.join(broadcast(lookup), list(join_keys), how)
    return salted_join(df, lookup, join_keys, salt_cols, how)


def with_join_hint(df: DataFrame, row_count: int) -> DataFrame:
    """Add a join hint to a narrow DataFrame: broadcast if it is small enough, to avoid shuffling the joined texts.

    Otherwise use a shuffle hash join, which shuffles the texts but does not sort them.
    """
    return broadcast(df) if row_count <= MAX_BROADCAST_ROWS else df.hint("shuffle_hash")
