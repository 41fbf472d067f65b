"""Stratified sharding: interleave sources proportionally so each shard matches the corpus's source distribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.rows import materialize_keyed_rows, join_decisions
from quotemill.llm.skew import uniform_hash, with_running_total
from quotemill.session import materialize


def assign_shards(
    docs: DataFrame, num_shards: int, stratum: str = "source", seed: int = 0
) -> DataFrame:
    """Add ``shard`` (0 to ``num_shards - 1``) and ``slot``, the row's position in its shard, contiguous from 0.

    Rows are shuffled within their stratum by a seeded hash of ``doc_id``. Rank ``r`` of ``n`` maps to the sort key
    ``(r + phase) / n``, so a global sort spaces every stratum evenly; the seeded phase stops small strata from
    clustering in the middle. The sorted rows are split into shards whose sizes differ by at most one, so any
    contiguous range of a shard also has the corpus's distribution. Both rankings are computed in parallel buckets,
    and no Python runs on the executors.

    Null is treated as a regular stratum. Duplicate texts are distributed like other rows. Rows with a null or
    duplicate id are ordered by content, and each gets a slot. With fewer rows than shards, some shards stay empty.
    All columns are preserved, except that existing ``shard`` or ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    hash_key = F.coalesce(
        F.col("row_key.doc_id").cast("string"), F.col("row_key.content").cast("string")
    )
    keyed_df = materialize_keyed_rows(docs)
    randomized_df = keyed_df.withColumns(
        {"stratum": F.col("row")[stratum], "draw": uniform_hash(seed, hash_key)}
    ).drop("row")
    ranked_df = with_running_total(
        randomized_df, ["stratum"], "draw", ["row_key", "serial"]
    )
    relative_rank = (F.col("before") + uniform_hash(seed, "stratum")) / F.col("total")
    relative_ranks_df = materialize(
        ranked_df.select("serial", "row_key", relative_rank.alias("fraction"))
    )
    assigned_df = (
        with_running_total(relative_ranks_df, [], "fraction", ["row_key", "serial"])
        .withColumn("shard", F.expr(f"int(before * {num_shards} div total)"))
        .selectExpr(
            "serial",
            "shard",
            f"before - (shard * total + {num_shards - 1}) div {num_shards} AS slot",
        )
    )
    return join_decisions(keyed_df, assigned_df)


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write each shard to a new ``<output_dir>/shard=<n>`` partition. Reading its files by name gives slot order."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)
