"""Test the physical plan properties that the jobs depend on to scale."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from pricelens import Settings
from pricelens.operators.report_checks import validate_offers
from pricelens.partitioning import (
    broadcast_if_small,
    filter_by_keys,
    join_lookup,
    read_in_shards,
)
from pricelens.plans.registry import discover_jobs
from pricelens.plans.run import RunContext
from pricelens.plans.stored_pages import PageStore
from pricelens.sources.outputs import Output
from tests.building import make_fetch_row, write_tables

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def job_plan(spark, sample_data, plan_of):
    return lambda name: plan_of(JOBS[name](spark, str(sample_data / "sf0.001")))


def count(operator: str, plan: str) -> int:
    return len(re.findall(rf"^\(\d+\) {operator}", plan, re.MULTILINE))


def test_revenue_by_sku_pushes_down_sales_period_and_avoids_python_udfs(job_plan):
    plan = job_plan("revenue_by_sku")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(op_date.*LessThanOrEqual\(op_date", plan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(operation_id.*\nReadSchema: .*quantity",
        plan,
    )
    assert (
        "posted_at" not in plan and "partner_name" not in plan and "Python" not in plan
    )


def test_price_gap_uses_two_shuffles_and_no_collect_list(job_plan):
    plan = job_plan("price_gap")
    assert (count("Scan", plan), count("Exchange", plan)) == (1, 2)
    assert "collect_list" not in plan and "seen_at" not in plan


def test_latest_run_filter_is_pushed_down(job_plan):
    assert re.search(
        r"PushedFilters: .*EqualTo\(run_date", job_plan("repricing_proposals")
    )


def test_report_validation_pushes_down_run_date_filters(spark, sample_data, plan_of):
    run = RunContext(spark, str(sample_data / "sf0.001"), Settings())
    plan = plan_of(
        validate_offers(
            run.table("manufacturers"),
            run.latest_offers(),
            run.offer_log,
            run.latest_date,
        )
    )
    assert (
        len(re.findall(r"PushedFilters: .*(?:EqualTo|In)\(run_date", plan))
        == plan.count("offer_log.parquet")
        == 2
    )
    assert "seen_at" not in plan


def test_title_matching_joins_on_signatures_once(job_plan):
    assert (
        len(re.findall(r"hashpartitioning\(signature", job_plan("match_titles"))) == 2
    )


def test_top_ten_limit_is_applied_before_shuffle(job_plan):
    assert count("WindowGroupLimit", job_plan("undercut_best_sellers")) == 2


@pytest.mark.parametrize(
    "name, page_tables",
    [("parse_offer_prices", 1), ("refresh_own_price", 2), ("report_coverage", 2)],
)
def test_each_page_table_is_parsed_once(job_plan, name, page_tables):
    plan = job_plan(name)
    assert (count("ArrowEvalPython", plan), count("BatchEvalPython", plan)) == (
        page_tables,
        0,
    )


def get_shuffled_columns(plan: str) -> set[str]:
    exchange_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput \[\d+\]: (.*)", plan, re.MULTILINE
    )
    return set(re.findall(r"(\w+)#", "".join(exchange_inputs)))


@pytest.mark.parametrize(
    "name", ["extract_products", "extract_offers", "extract_own_price", "lookup_sku"]
)
def test_pages_are_parsed_before_shuffle(job_plan, name):
    shuffled_columns = get_shuffled_columns(job_plan(name))
    assert shuffled_columns and "html" not in shuffled_columns


def test_small_file_is_read_in_parallel_without_shuffle(spark, tmp_path, plan_of):
    spark.range(50_000, numPartitions=1).selectExpr(
        "id", "md5(string(id)) AS text"
    ).write.parquet(f"{tmp_path}/pages")
    sharded_df = read_in_shards(spark.read.parquet(f"{tmp_path}/pages"), "id")
    assert count("Exchange", plan_of(sharded_df)) == 0
    partition_sizes = [
        row["count"]
        for row in sharded_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 50_000 and len(partition_sizes) == min(
        8, spark.sparkContext.defaultParallelism
    )


def test_page_store_reads_without_shuffling_html_and_ignores_repeated_load(
    spark, tmp_path, plan_of
):
    def get_store_size_bytes() -> int:
        table_dirs = (
            tmp_path / "store" / name for name in ("page_store", "fetch_ledger")
        )
        return sum(
            path.stat().st_size
            for table_dir in table_dirs
            for path in table_dir.rglob("*")
        )

    settings = Settings(output_dir=str(tmp_path / "store"))
    store_sizes = []
    for pages in (
        [make_fetch_row("a", "old"), make_fetch_row("b", "only")],
        [make_fetch_row("a", "new")],
        [],
    ):
        JOBS["ingest_pages"](
            spark, write_tables(tmp_path / "in", offer_pages=pages), settings
        )
        store_sizes.append(get_store_size_bytes())
    assert store_sizes[0] < store_sizes[1] == store_sizes[2]
    stored_df = PageStore(Output(spark, settings.output_dir)).page_table("offer")
    assert sorted(row.html for row in stored_df.collect()) == ["new", "only"]
    assert not re.search(
        r"max_by.*html", plan := plan_of(stored_df)
    ) and "html" not in get_shuffled_columns(plan)


def test_full_run_sorts_report_once(spark, sample_data, monkeypatch):
    dataframe_class = type(spark.range(0))
    sort_calls = []
    for method in ("orderBy", "sort", "repartitionByRange"):

        def record_sort_call(df, *sort_keys, original=getattr(dataframe_class, method)):
            sort_calls.append(sort_keys)
            return original(df, *sort_keys)

        monkeypatch.setattr(dataframe_class, method, record_sort_call)
    JOBS["full_run"](spark, str(sample_data / "sf0.001"))
    assert len(sort_calls) == 1


@pytest.fixture
def skewed(spark, configured):
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds to detect the skew."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    return spark.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS text"
    )


def test_join_lookup_uses_skew_join_when_lookup_is_too_large_to_broadcast(
    skewed, plan_of
):
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), "key")
    assert len(joined_df.collect()) == 90_000
    assert "skew=true" in plan_of(joined_df)


def test_filter_by_keys_uses_skew_join_even_when_followed_by_group_by(skewed, plan_of):
    aggregated_df = (
        filter_by_keys(skewed, skewed.select("key")).groupBy("key", "text").count()
    )
    assert len(aggregated_df.collect()) == 90_000
    assert "skew=true" in plan_of(aggregated_df)


def test_lookup_is_broadcast_only_within_row_limit(spark, configured, plan_of):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    for n_rows, expected_broadcasts in [(10, 1), (11, 0)]:
        joined_df = spark.range(100).join(
            broadcast_if_small(spark.range(n_rows), max_rows=10), "id"
        )
        assert count("BroadcastExchange", plan_of(joined_df)) == expected_broadcasts
