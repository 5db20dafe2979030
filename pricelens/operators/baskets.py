"""Market basket analysis: find products that are frequently sold together.

Exact co-occurrence counts require enumerating pairs, so the work is pruned and partitioned first:

- Products below the minimum support (`min_baskets`) are dropped.
- A frequent pair's smallest shared basket is never among either product's `min_baskets - 1` largest. Each product
  therefore skips up to that many large baskets, which are checked afterwards for the candidate pairs only.
- The remaining items of each basket are split into blocks, so block pairs can be distributed across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from pricelens.operators import sales
from pricelens.partitioning import join_lookup, repartition_for_fanout
from pricelens.settings import OperationKinds
from pricelens.sources.inputs import SalesTables
from pricelens.workspace import materialize


def _block_pairs(items: DataFrame) -> DataFrame:
    """Build `left` and `right` item blocks such that each pair of items in a basket is covered by exactly one row."""
    blocks = materialize(
        items.withColumn("block", pmod(xxhash64("item.product_id"), "n_blocks"))
        .groupBy("operation_id", "n_blocks", "block")
        .agg(collect_list("item").alias("items"))
    )
    self_pairs = blocks.select(
        col("items").alias("left"), col("items").alias("right"), lit(True).alias("same")
    )
    split_baskets = blocks.filter(col("n_blocks") > 1)

    def replicate_blocks(
        side: str, first: Column, last: Column, block_col: str, partner_col: str
    ) -> DataFrame:
        """Replicate each block once per partner block from `first` to `last`, inclusive."""
        partner = explode(when(first <= last, sequence(first, last))).alias(partner_col)
        return split_baskets.select(
            "operation_id",
            col("block").alias(block_col),
            partner,
            col("items").alias(side),
        )

    left_blocks = replicate_blocks(
        "left", col("block") + 1, col("n_blocks") - 1, "low", "high"
    )
    right_blocks = replicate_blocks("right", lit(0), col("block") - 1, "high", "low")
    cross_pairs = left_blocks.join(
        right_blocks.hint("merge"), ["operation_id", "low", "high"]
    )
    return self_pairs.filter(size("left") > 1).unionByName(
        cross_pairs.select("left", "right", lit(False).alias("same"))
    )


def basket_members(tables: SalesTables, kinds: OperationKinds) -> DataFrame:
    """Return the (`operation_id`, `product_id`) pairs of valid sales, deduplicating before the joins."""
    sold_items = (
        tables.operation_lines.filter(col("quantity") > 0)
        .select("operation_id", "product_id")
        .distinct()
    )
    operations = sales.get_valid_operations(tables, kinds).filter(
        col("op_type_id").isin(*kinds.sales)
    )
    return sales.in_catalog(
        sold_items.join(operations.select("operation_id"), "operation_id"), tables
    )


def _add_skipped_basket_counts(pairs: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Increase each pair's `n_both` by the number of its `skipped` baskets that contain both products."""
    pair_baskets = pairs.withColumn("operation_id", explode_outer("skipped"))
    for side in "ab":
        members = large_baskets.select(
            "operation_id",
            col("product_id").alias(f"product_{side}"),
            lit(1).alias(side),
        )
        pair_baskets = pair_baskets.join(
            members, ["operation_id", f"product_{side}"], "left"
        )
    n_both = F.max("n_both") + count(col("a") + col("b"))
    return pair_baskets.groupBy("product_a", "product_b", "n_a", "n_b").agg(
        n_both.alias("n_both")
    )


def find_frequent_pairs(
    members: DataFrame, min_baskets: int = 3, block_size: int = 512
) -> DataFrame:
    """Return the product pairs in `basket_members` that share at least `min_baskets` baskets, with their lift."""
    members = materialize(members)
    baskets = materialize(members.groupBy("operation_id").agg(count("*").alias("size")))
    is_large = col("size") > block_size
    n_baskets, n_large_baskets = baskets.agg(count("*"), count_if(is_large)).first()

    products = (
        members.groupBy("product_id")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_baskets)
    )
    members_to_pair = members.join(
        baskets.filter((col("size") > 1) & ~is_large), "operation_id"
    )
    skipped_ids = array().cast("array<bigint>")
    if n_large_baskets:
        size_rank = row_number().over(
            Window.partitionBy("product_id").orderBy(desc("size"), "operation_id")
        )
        large_baskets = members.join(baskets.filter(is_large), "operation_id")
        large_baskets = materialize(
            large_baskets.select(
                *members.columns, (size_rank < min_baskets).alias("sits_out")
            )
        )
        skipped_df = (
            large_baskets.filter("sits_out")
            .groupBy("product_id")
            .agg(collect_list("operation_id").alias("skipped"))
        )
        products = products.join(skipped_df, "product_id", "left")
        skipped_ids = coalesce("skipped", skipped_ids)
        remaining_members = large_baskets.filter("NOT sits_out").drop("sits_out")
        sizes = remaining_members.groupBy("operation_id").agg(count("*").alias("size"))
        members_to_pair = members_to_pair.unionByName(
            join_lookup(remaining_members, sizes, "operation_id", "inner")
        )
    products = materialize(products.withColumn("skipped", skipped_ids))

    # Join products last to avoid skew: otherwise all blocks of a basket are aggregated in the task that joined it.
    item = struct("product_id", size("skipped").alias("n_skipped"))
    n_blocks = ceil(col("size") / block_size)
    items = members_to_pair.join(products, "product_id").withColumns(
        {"n_blocks": n_blocks, "item": item}
    )
    left_id = col("one.product_id")
    right_id = col("other.product_id")
    pairs = (
        repartition_for_fanout(_block_pairs(items))
        .select("same", "right", explode("left").alias("one"))
        .select("same", "one", explode("right").alias("other"))
        .filter(~col("same") | (left_id < right_id))
        .groupBy(
            least(left_id, right_id).alias("product_a"),
            greatest(left_id, right_id).alias("product_b"),
        )
        .agg(
            count("*").alias("n_both"),
            F.max(greatest("one.n_skipped", "other.n_skipped")).alias("n_skipped"),
        )
        .filter(col("n_both") + col("n_skipped") >= min_baskets)
        .join(products.toDF("product_a", "n_a", "skipped_a"), "product_a")
        .join(products.toDF("product_b", "n_b", "skipped_b"), "product_b")
    )
    if n_large_baskets:
        pairs = _add_skipped_basket_counts(
            pairs.withColumn("skipped", array_union("skipped_a", "skipped_b")),
            large_baskets,
        )
    return (
        pairs.filter(col("n_both") >= min_baskets)
        .select("product_a", "product_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift",
            col("n_both") * float(n_baskets) / (col("n_a").cast("double") * col("n_b")),
        )
    )
