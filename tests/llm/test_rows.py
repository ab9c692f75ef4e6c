from pyspark.sql.functions import spark_partition_id

from flightlake.llm.rows import KEY_COLUMNS, wrap_with_key, add_row_numbers


def test_duplicate_rows_are_numbered_without_partition_skew(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    docs_df = spark.range(0, 30_000, 1, 4).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id < 30 THEN 1 ELSE id END AS doc_id",
        "'words' AS text",
        "id % 2 AS lang",
    )
    keyed_df = wrap_with_key(docs_df, "text")
    numbered_df = add_row_numbers(
        keyed_df, keyed_df.groupBy(KEY_COLUMNS).count().where("count > 1")
    )
    result = (
        numbered_df.select("id", "turn", spark_partition_id().alias("task"))
        .toPandas()
        .sort_values(["id", "turn"])
    )
    assert len(result) == 30_000
    assert (result["turn"] == result.groupby("id").cumcount() + 1).all()
    assert result["turn"].max() == 10_000
    assert result.groupby(["id", "task"]).size().max() < 2_500
