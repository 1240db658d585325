from pyspark.sql import SparkSession

from hostweave.session import clone_session


def test_cloned_session_inherits_checkpoint_dir_updated_by_builder(spark, tmp_path):
    original_dir = spark.conf.get("spark.checkpoint.dir")
    try:
        updated_session = SparkSession.builder.config(
            "spark.checkpoint.dir", str(tmp_path)
        ).getOrCreate()
        assert clone_session(updated_session, {}).conf.get(
            "spark.checkpoint.dir"
        ) == str(tmp_path)
    finally:
        SparkSession.builder.config("spark.checkpoint.dir", original_dir).getOrCreate()
