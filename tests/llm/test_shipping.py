"""Tests that Spark tasks can import the package from the archive shipped to executors."""

import sys
from zipimport import zipimporter

from viewrank.llm.shipping import ship_package
from viewrank.sources.files import HadoopFileSystem
from viewrank.sources.scratch import scratch_scope


def test_package_is_shipped_once_and_survives_scratch_cleanup(spark):
    with scratch_scope():
        ship_package(spark)
    ship_package(spark)
    (archive_uri,) = (
        file for file in spark.sparkContext.listFiles if "viewrank" in file
    )
    assert HadoopFileSystem(spark, archive_uri).exists(archive_uri)

    def is_importable(_) -> bool:
        (zip_path,) = (
            entry for entry in sys.path if entry.endswith("viewrank-tasks.zip")
        )
        return zipimporter(f"{zip_path}/viewrank/llm").find_spec("tokens") is not None

    assert spark.sparkContext.parallelize([0], 1).map(is_importable).collect() == [True]
