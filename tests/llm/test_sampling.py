from pricelens.llm.sampling import uniform_hash, sample_by_hash, presample_by_hash


def test_sample_keeps_lowest_hashes_and_presample_is_bounded(spark):
    df = spark.range(200_000)
    assert sample_by_hash(df, "id", 1000).collect() == df.orderBy(
        uniform_hash("id")
    ).take(1000)
    assert presample_by_hash(df, "id", 1000).count() < 2000


def test_skewed_key_does_not_shrink_sample(spark):
    df = spark.range(200_000).selectExpr("if(id % 10 = 0, id, 1) AS id")
    assert presample_by_hash(df, "id", 1000).distinct().count() >= 1000
