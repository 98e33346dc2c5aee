"""Five-stage pipeline that turns raw documents into an ordered training corpus.

Each stage takes the previous stage's output and a directory containing the ``labels`` and
``benchmark`` tables. All stages preserve extra columns and return empty output for empty input.
Null and duplicate ``doc_id`` values are handled in stage two, the first to compare documents.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import curriculum
from viewrank.llm.decontamination import Decontaminator
from viewrank.llm.frames import WORD_PATTERN, shuffle_cleanup, unique_column_name
from viewrank.llm.jaccard_join import JaccardJoin
from viewrank.llm.lines import LineDeduplicator
from viewrank.llm.queries import MIX_SCHEDULES, fit_quality_model, read_corpus_table
from viewrank.sources.parquet import write_files
from viewrank.sources.scratch import scratch_folder, scratch_scope


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the labels; null text is scored as empty."""
    return docs.filter(
        fit_quality_model(spark, docs, sf_dir).score(F.col("text")) >= 0.5
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines, update ``n_chars`` and drop documents that lose all their words."""
    removed_count_col = unique_column_name(docs, "lines_removed")
    is_unchanged = F.col(removed_count_col) == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    deduped_df = LineDeduplicator().clean(docs, count_as=removed_count_col)
    filtered_df = deduped_df.filter(is_unchanged | F.col("text").rlike(WORD_PATTERN))
    return filtered_df.withColumn("n_chars", n_chars).drop(removed_count_col)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates."""
    return JaccardJoin().keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return Decontaminator().drop_leaking(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per scheduled document read, with ``epoch``, ``progress`` and ``position``."""
    sizes = curriculum.compute_doc_sizes(docs)
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes, MIX_SCHEDULES)
    )
    return curriculum.arrange_documents(
        docs, curriculum.plan_curriculum(sizes, targets)
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each output to the shared scratch directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = scratch_folder(spark, name)
        with scratch_scope(), shuffle_cleanup(spark):
            output_df = stage(spark, docs, sf_dir)
            write_files(output_df, output_path)
        docs = spark.read.schema(output_df.schema).parquet(output_path)
    return docs
