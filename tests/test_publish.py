"""Published tables: replaced at once, without breaking readers of the previous rows."""

from __future__ import annotations

import threading
import time

import pytest
from pyspark.sql import functions as F

from lakeline.plans.publish import namespace_location, publish_table, remove_replaced
from lakeline.sources.tables import path_exists


def test_a_result_survives_the_next_publish(spark):
    first = publish_table(spark.range(5), "published.numbers")
    second = publish_table(spark.range(7).withColumnRenamed("id", "n"), "published.numbers")
    assert first.count() == 5 and second.count() == 7
    assert spark.table("published.numbers").columns == ["n"]


def test_readers_always_find_a_whole_table(spark):
    publish_table(spark.range(100), "published.polled", description="Numbers.", comments=str.upper)
    found, failures, done = set(), [], threading.Event()

    def poll() -> None:
        while not done.is_set():
            try:
                found.add(spark.table("published.polled").count())
            except Exception as failure:  # any failure of a reader counts
                failures.append(failure)

    reader = threading.Thread(target=poll)
    reader.start()
    for k in range(1, 21):
        publish_table(spark.range(100 * (k + 1)), "published.polled", description="Numbers.", comments=str.upper)
    done.set()
    reader.join()
    assert not failures and found <= {100 * k for k in range(1, 22)}
    assert spark.table("published.polled").schema["id"].metadata["comment"] == "ID"


def test_replaced_versions_go_after_a_while(spark):
    folders = [publish_table(spark.range(3).withColumn("k", F.lit(k)), "published.kept").inputFiles()[0].rpartition("/")[0] for k in range(3)]
    assert all(path_exists(spark, f) for f in folders)
    time.sleep(0.1)
    assert remove_replaced(spark, keep_seconds=0.1) >= 2
    assert [path_exists(spark, f) for f in folders] == [False, False, True]
    assert spark.table("published.kept").count() == 3


def test_a_failed_publish_leaves_table_and_folder_alone(spark, scratch_dir):
    publish_table(spark.range(4), "published.failing")
    with pytest.raises(Exception, match="made up"):
        publish_table(spark.range(9).select(F.raise_error(F.lit("made up for the test")).cast("long").alias("id")), "published.failing")
    assert spark.table("published.failing").count() == 4
    root = f"{namespace_location(spark, 'published')}/failing"
    listed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    assert len(listed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(listed)) == 1
