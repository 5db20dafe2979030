"""Estimate each shop's price level, controlling for differences in product mix.

Log price is modelled as a product-run fixed effect plus a shop fixed effect. Demeaning within each
product and run eliminates the product-run effects exactly. Spark aggregates the prices into the
remaining normal equations, which have one unknown per shop regardless of the number of products.
The system is solved with the conjugate gradient method.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    log,
    size,
    sort_array,
    struct,
    when,
)

from pricelens.operators.prices import PRODUCT_RUN_KEY
from pricelens.workspace import materialize

# Maximum number of weights to collect to the driver (enough for 1,000 shops). Larger matrices stay distributed.
MAX_LOCAL_WEIGHTS = 1_000_000

_MatVec = Callable[[np.ndarray], np.ndarray]


def build_normal_equations(prices: DataFrame) -> DataFrame:
    """Compute a `weight` for each pair of shops that share a product. Diagonal rows also hold the shop's totals.

    Products priced by the same set of shops are pre-aggregated, so each set is exploded once rather than per product.
    """
    log_price = log("price").alias("log_price")
    is_diagonal = col("shop") == col("other")
    return (
        prices.groupBy(*PRODUCT_RUN_KEY)
        .agg(
            sort_array(collect_list(struct("shop", log_price))).alias("quotes"),
            avg(log_price).alias("mean"),
        )
        .select(col("quotes.shop").alias("shops"), "mean", inline("quotes"))
        .groupBy("shop", "shops")
        .agg(
            count("*").alias("n"),
            F.sum(col("log_price") - col("mean")).alias("deviation"),
        )
        .withColumn("other", explode("shops"))
        .groupBy("shop", "other")
        .agg(
            F.sum(col("n") / size("shops")).alias("weight"),
            F.sum(when(is_diagonal, col("n"))).alias("n_prices"),
            F.sum(when(is_diagonal, col("deviation"))).alias("deviation"),
        )
    )


def _make_local_matvec(equations: DataFrame, shops: pa.ChunkedArray) -> _MatVec:
    """Collect the weight matrix once and return a function that multiplies it by a per-shop vector."""
    table = equations.select("shop", "other", "weight").toArrow()
    row_idx, col_idx = (
        pc.index_in(table[name], shops).to_numpy() for name in ("shop", "other")
    )
    return lambda vector: np.bincount(
        row_idx, table["weight"].to_numpy() * vector[col_idx], len(shops)
    )


def _make_distributed_matvec(equations: DataFrame, shops: pa.ChunkedArray) -> _MatVec:
    """Return a function that multiplies the weight matrix by a per-shop vector, running a join on each call."""

    def matvec(vector: np.ndarray) -> np.ndarray:
        vector_df = equations.sparkSession.createDataFrame(
            pa.table({"other": shops, "value": vector})
        )
        sums = (
            equations.join(vector_df, "other")
            .groupBy("shop")
            .agg(F.sum(col("weight") * col("value")))
            .toArrow()
        )
        return sums[1].take(pc.index_in(shops, sums["shop"])).to_numpy()

    return matvec


def _find_connected_shops(shop_mask: np.ndarray, weight_matvec: _MatVec) -> np.ndarray:
    """Return a mask of the shops transitively connected to those in `shop_mask` through shared products."""
    while (
        (reachable := weight_matvec(shop_mask.astype(float)) > 0) != shop_mask
    ).any():
        shop_mask = reachable
    return shop_mask


def _solve_conjugate_gradient(
    matvec: _MatVec, rhs: np.ndarray, diagonal: np.ndarray
) -> np.ndarray:
    """Solve `matvec(x) = rhs` for x, using the approximate matrix `diagonal` as a preconditioner."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs / diagonal
    # In exact arithmetic, the method converges in at most one iteration per unknown.
    for _ in range(10 * len(rhs) + 100):
        if np.abs(residual / diagonal).max() <= 1e-14:
            return solution
        matvec_result = matvec(direction)
        residual_norm_sq = residual @ (residual / diagonal)
        step_size = residual_norm_sq / (direction @ matvec_result)
        solution = solution + step_size * direction
        residual = residual - step_size * matvec_result
        direction = (
            residual / diagonal
            + residual @ (residual / diagonal) / residual_norm_sq * direction
        )
    raise ArithmeticError("The price levels did not converge")


def estimate_price_levels(
    prices: DataFrame, own_shop: str, max_local_weights: int = MAX_LOCAL_WEIGHTS
) -> DataFrame:
    """Estimate each shop's `price_level` relative to `own_shop` from the output of `get_positive_prices`.

    The level is null for shops that are not connected to `own_shop` through shared products.
    """
    equations = materialize(build_normal_equations(prices))
    totals_df = equations.filter("shop = other").select("shop", "n_prices", "deviation")
    totals = totals_df.toArrow()
    is_own = pc.equal(totals["shop"], own_shop).to_numpy()
    if not is_own.any():
        return totals_df.select(
            "shop", "n_prices", lit(None).cast("double").alias("price_level")
        )

    make_matvec = (
        _make_local_matvec
        if equations.count() <= max_local_weights
        else _make_distributed_matvec
    )
    weight_matvec = make_matvec(equations, totals["shop"])
    n_prices = totals["n_prices"].to_numpy()
    is_connected = _find_connected_shops(is_own, weight_matvec)
    free_mask = is_connected & ~is_own
    effects = _solve_conjugate_gradient(
        lambda x: (n_prices * x - weight_matvec(x)) * free_mask,
        totals["deviation"].to_numpy() * free_mask,
        n_prices,
    )
    levels = totals.drop_columns("deviation").append_column(
        "price_level", pa.array(np.exp(effects), mask=~is_connected)
    )
    return prices.sparkSession.createDataFrame(levels)
