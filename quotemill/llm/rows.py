"""Helpers for joining results computed on a narrow projection back to the full rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.session import materialize

# Size of the key bitmap in 64-bit words, regardless of the number of keys.
_SIEVE_WORDS = 2**17


def row_key() -> Column:
    """Build a join key from ``doc_id`` and a hash of the whole row. It works even for null or duplicate ids."""
    key = F.struct("doc_id", F.xxhash64(F.struct("*").cast("string")))
    # Match the type read back from Parquet, so joins need no cast and can reuse existing partitioning on this key.
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("row_key")


def with_row_key(docs: DataFrame) -> DataFrame:
    """Return ``(row_key, row)``. Nesting the input columns in a struct avoids name collisions with operator columns."""
    return docs.select(row_key(), F.struct("*").alias("row"))


def distinct_keyed_rows(docs: DataFrame) -> DataFrame:
    """Apply :func:`with_row_key` and deduplicate the rows. Duplicates are dropped map-side before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy("row_key"))
    return (
        with_row_key(docs)
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
        .drop("repeat")
    )


def prefilter_by_key_bitmap(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` may be in ``keys_df``, without shuffling them. An exact join must follow.

    Only a fixed-size bitmap of the hashed keys is broadcast, so the false positive rate grows with the number of keys.
    """
    common_type = df.select(key).union(keys_df.select(key)).schema[key].dataType
    key_hash = F.xxhash64(F.col(key).cast(common_type))
    word_index = F.pmod(F.shiftright(key_hash, 6), F.lit(_SIEVE_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap_df = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        F.broadcast(bitmap_df),
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        "left_semi",
    )


def replicate_rows(
    docs: DataFrame, decisions_df: DataFrame, copies: Column
) -> DataFrame:
    """Repeat each distinct row ``copies`` times. ``copies`` aggregates ``decisions_df``, which has every row's ``row_key``.

    Only keys whose input or output count is not 1 are joined. Materializing them gives Spark their size, so it can
    broadcast a small set and avoid shuffling the text. Any duplicate rows are deduplicated before the join.
    """
    counts_df = decisions_df.groupBy("row_key").agg(
        F.count("*").alias("given"), copies.alias("copies")
    )
    overrides_df = materialize(counts_df.filter("given != 1 OR copies != 1"))
    keyed_df = (
        with_row_key(docs)
        if overrides_df.filter("given > 1").isEmpty()
        else distinct_keyed_rows(docs)
    )
    joined_df = keyed_df.join(overrides_df, "row_key", "left")
    return joined_df.selectExpr(
        "row", "explode(array_repeat(0, int(ifnull(copies, 1))))"
    ).select("row.*")


def materialize_keyed_rows(docs: DataFrame) -> DataFrame:
    """Materialize :func:`with_row_key` in shared scratch space, adding a ``serial`` id that is unique even for duplicates."""
    return materialize(
        with_row_key(docs).withColumn("serial", F.monotonically_increasing_id())
    )


def join_decisions(keyed_df: DataFrame, decisions_df: DataFrame) -> DataFrame:
    """Join the decision columns to the original rows on ``serial``, replacing columns of the same name.

    Computing decisions on a narrow projection and joining once means the text is shuffled only once.
    """
    decision_columns = [name for name in decisions_df.columns if name != "serial"]
    passthrough_columns = [
        name
        for name in keyed_df.schema["row"].dataType.names
        if name.lower() not in decision_columns
    ]
    return keyed_df.join(decisions_df, "serial").select(
        *[F.col("row")[name].alias(name) for name in passthrough_columns],
        *decision_columns
    )
