"""Read and write Parquet datasets."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewrank.sources.files import HadoopFileSystem

_WRITE_OPTIONS = {
    # View events compress so well that a default row group holds millions, all read by one task.
    "parquet.block.row.count.limit": "100000",
    # Publishing the output signals completion, so no _SUCCESS marker is needed.
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_STREAM_OPTIONS = {
    "recursiveFileLookup": "true",
    # By default Spark silently skips files that are a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def read_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet file, or all Parquet files under a directory.

    With Hive-style ``column=value`` partitioning, partition columns declared in the schema are
    populated from the directory names, and filters on them prune partitions.
    """
    is_partitioned = HadoopFileSystem(spark, path).is_partitioned(path)
    reader = spark.read.schema(schema).option("recursiveFileLookup", not is_partitioned)
    return reader.parquet(path).select(*StructType.fromDDL(schema).names)


def stream_files(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream the same data as :func:`read_files`, oldest first, up to ``max_files`` per batch.

    Files are read regardless of age, so the stream tracks the name of every processed file.
    """
    reader = spark.readStream.schema(schema).options(**_STREAM_OPTIONS)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(path)
    # Spark's partition discovery runs only at startup, when the directory may still be empty.
    depth = HadoopFileSystem(spark, path).depth(path)
    return df.select(
        *(
            F.coalesce(name, _partition_value(name, depth).cast(dtype)).alias(name)
            for name, dtype in df.dtypes
        )
    )


def write_files(df: DataFrame, path: str, split_by: str | None = None) -> None:
    """Write Parquet to a new or empty directory, optionally partitioned by ``split_by``."""
    df.write.options(**_WRITE_OPTIONS).parquet(
        path, mode="append", partitionBy=split_by
    )


def _partition_value(column: str, depth: int) -> Column:
    """Extract a partition value from a row's file path, skipping the first ``depth`` components."""
    pattern = f"^[^/]*(?://[^/]*)?+(?:/[^/]+){{{depth},}}/{column}=([^/]*)/"
    value_expr = f"regexp_extract(_metadata.file_path, '{pattern}')"
    # The value is percent-encoded twice: once for the directory name and again for the URL.
    for _ in range(2):
        value_expr = f"url_decode(replace({value_expr}, '+', '%2B'))"
    return F.expr(f"nullif(replace({value_expr}, '{_NULL_PARTITION}'), '')")
