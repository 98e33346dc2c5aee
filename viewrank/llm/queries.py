"""Predefined queries, each applying one text operator to a full table in an input directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewrank.llm import curriculum, secret_scan, urls
from viewrank.llm.decontamination import Decontaminator
from viewrank.llm.jaccard_join import JaccardJoin
from viewrank.llm.lines import LineDeduplicator
from viewrank.llm.pitman_yor import PitmanYorScorer
from viewrank.llm.quality import QualityModel, QualityTrainer
from viewrank.sources.inputs import input_location

# Mean weights of 1, 2 and 3. Low-weight sources decay over training and high-weight ones ramp up.
MIX_SCHEDULES = ((1.5, 0.5), (2.0, 2.0), (2.5, 3.5))

URL_RULES = (
    urls.Rule("block", "net", "/"),
    urls.Rule("allow", "example.net", "/en/"),
    urls.Rule("block", "example.com", "/de/"),
    urls.Rule("allow", "org", "/fr/"),
)

URL_VERDICTS_SQL = f"""
WITH located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), rules(verdict, rule_host, rule_path) AS (
    VALUES {", ".join(str(tuple(rule)) for rule in URL_RULES)}
)
SELECT page_id, host, path, rule_host || rule_path AS rule,
       coalesce(verdict, CASE WHEN regexp_matches(
           string_split(host, '@')[-1], '(^|[^a-z])({"|".join(urls.SPAM_WORDS)})([^a-z]|$)'
       ) THEN 'block' ELSE 'allow' END) AS verdict
FROM located
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read the Parquet table ``table_name`` from the input directory."""
    return spark.read.parquet(input_location(input_dir, table_name))


def fit_quality_model(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> QualityModel:
    """Train the quality model on two thirds of the labels, holding out the rest for evaluation."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return QualityTrainer().fit(docs, labels.filter(~_is_quality_holdout()))


def line_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return LineDeduplicator().clean(docs.select("doc_id", "text"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 90% of the documents."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return PitmanYorScorer().score(docs, learn_from=_fold(10) != 0)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, predicted label and holdout flag."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    score = fit_quality_model(spark, docs, sf_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", _is_quality_holdout().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of known-pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    known_patterns = secret_scan.SECRET_PATTERNS
    return secret_scan.find_secrets(
        read_corpus_table(spark, sf_dir, "documents")
    ).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_patterns
        ),
        F.sha2(format_spans(filter_spans(*known_patterns)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and its number of similar documents."""
    return JaccardJoin().classes(read_corpus_table(spark, sf_dir, "documents"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched passages and their positions."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    annotated = Decontaminator().with_leaks(docs.select("doc_id", "text"), benchmark)
    return annotated.select(
        "doc_id", (F.size("leaks") > 0).alias("contaminated"), "leaks"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words the training curriculum samples from each document, including repeats."""
    sizes = curriculum.compute_doc_sizes(read_corpus_table(spark, sf_dir, "documents"))
    targets = curriculum.compute_source_targets(
        sizes, curriculum.assign_schedules_round_robin(sizes, MIX_SCHEDULES)
    )
    plan_by_doc = curriculum.plan_curriculum(sizes, targets).groupBy("doc_id")
    doc_totals = plan_by_doc.agg(
        F.sum("size").alias("taken"), F.min("position").alias("first_position")
    )
    with_targets = curriculum.join_targets(
        sizes.join(doc_totals, "doc_id", "left"), targets
    )
    columns = ["doc_id", "size", "source_size", "target", "taken", "first_position"]
    return with_targets.select(*columns).fillna(0, ["taken"])


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using the site rules, falling back to a spam domain blocklist."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    return urls.classify_urls(pages, urls.find_suspect_domains(pages), URL_RULES)


def _fold(num_folds: int) -> Column:
    """Assign each document to a fold by the CRC32 of its ID, so other tools can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def _is_quality_holdout() -> Column:
    return _fold(3) == 1
