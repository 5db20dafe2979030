"""Offer log streaming jobs: deduplicated observations, latest price gaps, undercut alerts and collection health."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial
from itertools import accumulate

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    count,
    count_if,
    explode,
    floor,
    lit,
    sequence,
    window,
    xxhash64,
)

from pricelens.functions.dates import interval, interval_since_epoch
from pricelens.operators import price_tables
from pricelens.operators.prices import PRODUCT_KEY
from pricelens.settings import Shops
from pricelens.sources.batch_tables import create_empty_df
from pricelens.sources.outputs import Output
from pricelens.streaming.files import catch_up
from pricelens.workspace import cached

OBSERVATION_KEY = (*PRODUCT_KEY, "url", "shop", "price", "run_date", "seen_at")

_ALERT_OBSERVATION_KEY = (*PRODUCT_KEY, "shop", "price", "seen_at", "seen_day")

# Maximum number of batch rows to broadcast, at one 8-byte hash per row.
_MAX_BROADCAST_KEYS = 2_000_000


def _prune_stored_rows(
    batch_df: DataFrame,
    stored_df: DataFrame,
    day_column: str,
    day_expr: Column,
    keys: Sequence[str],
) -> DataFrame:
    """Prune stored rows to the batch's days, given by `day_expr`, and on sparse days also to that day's `keys`.

    Sparse days are those with the fewest batch rows, up to the broadcast limit. This stops a few late rows from
    shuffling an entire historical partition. It is only an optimization: non-matching rows may remain.
    """
    key_hash = xxhash64(day_column, *keys)
    batch_keys = batch_df.withColumn(day_column, day_expr).select(
        key_hash.alias("key_hash"), col(day_column).alias("batch_day")
    )
    counts = sorted(
        batch_keys.groupBy("batch_day").count().collect(), key=lambda row: row["count"]
    )
    n_sparse = sum(
        total <= _MAX_BROADCAST_KEYS
        for total in accumulate(row["count"] for row in counts)
    )
    sparse_days, dense_days = (
        [row.batch_day for row in group]
        for group in (counts[:n_sparse], counts[n_sparse:])
    )
    hashes = broadcast(
        batch_keys.filter(col("batch_day").isin(sparse_days)).select("key_hash")
    )
    matched_df = stored_df.filter(col(day_column).isin(sparse_days)).join(
        hashes, key_hash == hashes.key_hash, "semi"
    )
    return matched_df.union(stored_df.filter(col(day_column).isin(dense_days)))


def _flag_new_rows(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Deduplicate both inputs in one null-safe aggregation, flagging rows absent from `stored_df` as `new`."""
    combined_df = batch_df.withColumn("new", lit(True)).unionByName(
        stored_df.withColumn("new", lit(False))
    )
    return combined_df.groupBy(*batch_df.columns).agg(bool_and("new").alias("new"))


def land_observations(offers: DataFrame, output: Output) -> DataFrame:
    """Append observations, deduplicated across batches, to a table partitioned by run date and return the table."""
    table = output.batch_table(
        "observations",
        offers.select(*OBSERVATION_KEY).schema,
        partition_by=["run_date"],
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        stored_df = _prune_stored_rows(
            batch_df, table.read(), "run_date", col("run_date"), OBSERVATION_KEY
        )
        table.apply(batch_id, _flag_new_rows(batch_df, stored_df).filter("new"))

    catch_up(
        offers.select(*OBSERVATION_KEY),
        output.path("progress/observations"),
        write_batch,
    )
    return table.read()


def upsert_latest_gaps(offers: DataFrame, output: Output, shops: Shops) -> DataFrame:
    """Upsert the latest price gap for each product in a batch and return the table."""
    schema = price_tables.newest_gaps(
        create_empty_df(offers.sparkSession, offers.schema), shops
    ).schema
    table = output.batch_table(
        "newest_gaps", schema, partial(price_tables.combine_newest_gaps, shops=shops)
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.apply(batch_id, price_tables.newest_gaps(batch_df, shops))

    catch_up(offers, output.path("progress/newest_gaps"), write_batch)
    return table.read()


def new_alerts(
    sightings: DataFrame, shops: Shops, within: timedelta, below_percent: int
) -> DataFrame:
    """Return observation pairs where a competitor's price is under `below_percent` percent of the own shop's.

    `sightings` must be deduplicated. The two observations must be at most `within` apart, and at least one `new`.
    The join key is product and time bucket, so only observations close in time are compared.
    """
    window_seconds = max(int(within.total_seconds()), 1)

    def to_bucket(timestamp: Column) -> Column:
        return floor(
            interval_since_epoch(timestamp).cast("bigint") / (2 * window_seconds)
        )

    def prefix_columns(prefix: str) -> list[Column]:
        return [
            col(name).alias(f"{prefix}_{name}") for name in ("seen_at", "price", "new")
        ]

    seen_at = col("seen_at")
    tolerance = interval(within)
    own_buckets = explode(
        sequence(to_bucket(seen_at - tolerance), to_bucket(seen_at + tolerance))
    ).alias("slot")
    own_df = sightings.filter(col("shop") == shops.own).select(
        *PRODUCT_KEY, own_buckets, *prefix_columns("own")
    )
    competitor_df = sightings.filter(col("shop") != shops.own)
    return (
        own_df.join(
            competitor_df.select(
                *PRODUCT_KEY,
                to_bucket(seen_at).alias("slot"),
                "shop",
                *prefix_columns("rival"),
            ),
            [*PRODUCT_KEY, "slot"],
        )
        .filter(col("own_new") | col("rival_new"))
        .filter(F.abs(col("own_seen_at") - col("rival_seen_at")) <= tolerance)
        .filter(col("rival_price") * 100 < col("own_price") * below_percent)
        .select(
            *PRODUCT_KEY,
            "shop",
            "own_seen_at",
            "own_price",
            "rival_seen_at",
            "rival_price",
        )
    )


def emit_undercut_alerts(
    offers: DataFrame,
    output: Output,
    shops: Shops,
    within: timedelta = timedelta(minutes=10),
    below_percent: int = 95,
) -> DataFrame:
    """Append an alert for each competitor price under `below_percent` percent of the own shop's price.

    The two observations must be at most `within` apart. Each alert is emitted exactly once, by the
    first batch in which both are available. Returns all alerts.
    """
    seen_at = col("seen_at")
    tolerance = interval(within)
    observations = (
        offers.filter(col("price") > 0)
        .withColumn("seen_day", seen_at.cast("date"))
        .select(*_ALERT_OBSERVATION_KEY)
    )
    find_alerts = partial(
        new_alerts, shops=shops, within=within, below_percent=below_percent
    )
    history = output.batch_table(
        "sightings", observations.schema, partition_by=["seen_day"]
    )
    alerts = output.batch_table(
        "undercut_alerts",
        find_alerts(history.read().withColumn("new", lit(False))).schema,
    )
    window_days = explode(
        sequence((seen_at - tolerance).cast("date"), (seen_at + tolerance).cast("date"))
    )

    def write_new_rows(
        batch_df: DataFrame, batch_id: int, stored_df: DataFrame
    ) -> None:
        with cached(_flag_new_rows(batch_df, stored_df)) as deduplicated_df:
            # Write alerts first: once the observations are stored, a replay would flag none of them as new.
            alerts.apply(batch_id, find_alerts(deduplicated_df))
            history.apply(batch_id, deduplicated_df.filter("new"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not history.batches():
            write_new_rows(batch_df, batch_id, history.read())
            return
        # Pruning takes two extra passes over the batch. Cache it on disk to leave memory for the tasks.
        with cached(batch_df, StorageLevel.DISK_ONLY) as cached_df:
            write_new_rows(
                cached_df,
                batch_id,
                _prune_stored_rows(
                    cached_df, history.read(), "seen_day", window_days, PRODUCT_KEY
                ),
            )

    catch_up(observations, output.path("progress/undercut_alerts"), write_batch)
    return alerts.read()


def monitor_collection_health(
    offers: DataFrame, output: Output, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Maintain total, unpriced and late row counts per shop and event-time hour, and return the table.

    With only one row per shop and hour, the aggregates are small enough to keep in the state store indefinitely.
    """
    is_late = col("logged_at") - col("seen_at") > interval(late_after)
    metrics = {
        "n_rows": count("*"),
        "n_unpriced": count_if(col("price").isNull() | (col("price") <= 0)),
        "n_late": count_if(is_late),
        "last_logged_at": F.max("logged_at"),
    }
    hourly_metrics = (
        offers.groupBy("shop", window("seen_at", "1 hour"))
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .select("shop", col("window.start").alias("hour_start"), *metrics)
    )

    def get_latest_metrics(df: DataFrame) -> DataFrame:
        """Return the latest metrics per shop and hour. Metrics never decrease, so the maximum is the latest value."""
        return df.groupBy("shop", "hour_start").agg(
            *(F.max(name).alias(name) for name in metrics)
        )

    table = output.batch_table(
        "collection_health", hourly_metrics.schema, get_latest_metrics
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.apply(batch_id, batch_df):
            # A replayed batch is already written, but must still be evaluated to update the state store.
            batch_df.count()

    catch_up(hourly_metrics, output.path("progress/collection_health"), write_batch)
    return table.read()
