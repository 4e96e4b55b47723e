"""Where writing queries put their runs, and which checkpoint folder is used."""

from patentscope import queries as q
from patentscope.session import checkpoint_dir


def test_output_root_follows_the_setting(spark, tmp_path):
    before = spark.conf.get(q.OUTPUT_DIR_CONF, None)
    spark.conf.set(q.OUTPUT_DIR_CONF, str(tmp_path))
    try:
        assert q.output_root(spark, "/data/sets/sf1/", "curated") == f"{tmp_path}/sf1/curated"
    finally:
        if before is None:
            spark.conf.unset(q.OUTPUT_DIR_CONF)
        else:
            spark.conf.set(q.OUTPUT_DIR_CONF, before)


def test_checkpoint_folder_is_stable(spark):
    first = checkpoint_dir(spark)
    assert first and checkpoint_dir(spark) == first
