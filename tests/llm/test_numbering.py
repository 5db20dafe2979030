from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from pricelens.llm.numbering import with_row_number
from tests.llm.corpus import assert_clashing_columns_preserved, with_clashing_columns

N_ROWS = 9000


@pytest.mark.parametrize("frequent_id", ["7", "NULL"])
def test_row_numbering_distributes_skewed_key_across_partitions(
    spark, configured, frequent_id
):
    configured(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    doc_id_expr = f"if(id % 3 = 0, {frequent_id}, id) AS doc_id"
    df = spark.range(N_ROWS).selectExpr("id AS line", doc_id_expr, "id % 3 AS kind")
    numbered_df = with_row_number(
        with_clashing_columns(df), "slot", "kind", ["doc_id"], lanes=256
    )
    actual = numbered_df.withColumn("task", spark_partition_id()).collect()

    assert sorted(row.line for row in actual) == list(range(N_ROWS))
    for kind in range(3):
        assert sorted(row.slot for row in actual if row.kind == kind) == list(
            range(N_ROWS // 3)
        )
    assert max(Counter(row.task for row in actual).values()) < N_ROWS / 8
    assert_clashing_columns_preserved(actual[::100], "slot")
