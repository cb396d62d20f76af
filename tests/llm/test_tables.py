"""Row numbers that don't depend on how a table is split into tasks."""

from pyspark.sql import functions as F

from pulseboard.llm.tables import attach, with_row


def test_numbers_outlive_other_splits(spark, tmp_path):
    path = str(tmp_path / "two files.parquet")
    spark.range(4000).repartition(2).write.option("parquet.block.size", 4096).parquet(path)
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    try:
        first = with_row(spark.read.parquet(path), F.col("id").alias("was")).toPandas()
        spark.conf.set(setting, "3000")
        again = spark.read.parquet(path)
        assert again.rdd.getNumPartitions() > 2
        found = attach(again, spark.createDataFrame(first)).toPandas()
    finally:
        spark.conf.set(setting, before)
    assert first["row"].is_unique
    assert len(found) == 4000 and (found["id"] == found["was"]).all()
