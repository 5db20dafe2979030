"""Test that the combined sheet for all manufacturers is formatted in parallel."""

from pyspark.sql.functions import spark_partition_id

from pricelens import Shops
from pricelens.operators.sheets import combined_sheets
from pricelens.workspace import materialize
from tests.building import RUN_DATE


def test_combined_sheet_preserves_report_partitioning(spark, configured):
    configured({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    report_df = spark.range(40, numPartitions=4).selectExpr(
        f"date '{RUN_DATE}' AS report_date",
        "'acme' AS manufacturer",
        "string(id) AS title",
        "'P1' AS sku",
        "id AS revenue",
        "1.50 AS gap_pct",
        "array(named_struct('shop', 'home', 'price', 2.00, 'is_cheapest', true)) AS prices",
        "id + 1 AS line",
    )
    lines = (
        combined_sheets(materialize(report_df), Shops())
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert sorted(line.position for line in lines) == list(range(1, 41))
    assert len({line.task for line in lines}) == 4
