"""Jobs that run the corpus operators on a data directory with production settings."""

import warnings
from datetime import UTC, datetime
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm.capture_index import build_capture_index
from seriesmart.llm.decontamination import flag_contaminated
from seriesmart.llm.languages import fit_languages, identify_languages
from seriesmart.llm.metric_tree import build_forest, quantise
from seriesmart.llm.mixing import Mix, get_distinct_values, fit_mix
from seriesmart.llm.near_duplicates import MinMaxHashing, find_near_duplicate_groups
from seriesmart.llm.pseudonyms import FORMATS, pseudonymise
from seriesmart.llm.secret_scan import PATTERNS, scan_secrets
from seriesmart.llm.sharding import shuffle_into_shards
from seriesmart.llm.toxicity import fit_toxicity, score_toxicity
from seriesmart.llm.warc import read_archives, write_archives
from seriesmart.sources.files import new_scratch_path
from seriesmart.sources.tables import table_path

SHARDS = 24
SOURCE_WEIGHTS = (5, 2, 1)
# Per-document storage overhead on top of the text: the id.
RECORD_OVERHEAD_BYTES = 8
# The pages table has no crawl timestamp.
UNKNOWN_CRAWL_TIME = datetime(1970, 1, 1, tzinfo=UTC)
PSEUDONYM_KEY_SETTING = "spark.seriesmart.pseudonymSecret"
PUBLIC_DEMO_KEY = "public key for trial runs"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def near_duplicates(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    docs = read_corpus_table(spark, data_dir)
    return find_near_duplicate_groups(docs, MinMaxHashing(percent)).drop("text_hash")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages, holding out a fifth from training for evaluation."""
    docs = read_corpus_table(spark, data_dir).withColumn("held_out", _in_fold(0, of=5))
    model = fit_languages(docs.filter(~F.col("held_out") & F.isnotnull("doc_id")))
    predictions = identify_languages(docs, model)
    shares = F.transform(
        "languages", lambda x: F.format_string("%s:%.3f", x.lang, x.share)
    )
    mixture = F.array_join(shares, ",").alias("mixture")
    return predictions.select("doc_id", "held_out", "lang_pred", "score", mixture)


def shard_assignment(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign shards and slots by uniform shuffle, with sizes and checksums for verification.

    ``law`` is always ``rows``, meaning shards are balanced by row count. Adding a shard requires
    full resharding, so ``grown_shard`` is null.
    """
    text_bytes = F.col("text").cast("binary")
    return shuffle_into_shards(read_corpus_table(spark, data_dir), shards).select(
        "doc_id",
        (F.zeroifnull(F.length(text_bytes)).cast("long") + RECORD_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document overlaps the benchmark."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_corpus_table(spark, data_dir), benchmark)


def fit_source_mix(docs: DataFrame) -> Mix:
    """Fit a mix the size of the corpus, assigning ``SOURCE_WEIGHTS`` to sources round-robin."""
    weights = dict(zip(get_distinct_values(docs, "source"), cycle(SOURCE_WEIGHTS)))
    return fit_mix(docs, {"source": weights})


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word and copy counts, along with its source's target."""
    return (
        fit_source_mix(read_corpus_table(spark, data_dir))
        .decisions()
        .select(
            "doc_id",
            "size",
            "source_size",
            F.col("source_target").alias("target"),
            (F.col("size") * F.col("copies")).alias("taken"),
            "copies",
            "rate",
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = fit_toxicity(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find the top ``k`` embeddings by quantised inner product for each id divisible by 20."""
    vector = quantise(F.col("embedding"), 64).alias("vector")
    forest = build_forest(
        read_corpus_table(spark, data_dir, "embeddings").select("vec_id", vector)
    )
    return forest.search(forest.vectors.filter(F.col("vec_id") % 20 == 0), k)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secrets per document: counts and a digest of the pattern matches, plus all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERNS
        ),
        F.sha2(format_spans(filter_spans(*PATTERNS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def page_archive(
    spark: SparkSession,
    data_dir: str,
    output_root: str | None = None,
    crawled_at: datetime = UNKNOWN_CRAWL_TIME,
) -> DataFrame:
    """Archive all pages under ``output_root/warc``, then read the records back and index them."""
    warc_dir = f"{output_root or new_scratch_path(spark)}/warc"
    write_archives(
        read_corpus_table(spark, data_dir, "pages"), warc_dir, F.lit(crawled_at)
    )
    return build_capture_index(read_archives(spark, warc_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "capture_number",
        "position",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with pseudonyms and count the replacements."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, PUBLIC_DEMO_KEY)
    if key == PUBLIC_DEMO_KEY:
        warnings.warn(
            f"anyone can undo this result; set {PSEUDONYM_KEY_SETTING}", stacklevel=2
        )
    pseudonymised = pseudonymise(
        read_corpus_table(spark, data_dir).select("doc_id", "text"), key
    )
    return pseudonymised.withColumn(
        "n_replaced", sum(F.col(f"n_{name}") for name in FORMATS)
    )


JOBS = {
    job.__name__: job
    for job in (
        near_duplicates,
        document_languages,
        shard_assignment,
        benchmark_contamination,
        source_mix,
        toxicity_scores,
        nearest_embeddings,
        secret_findings,
        page_archive,
        pseudonymised_documents,
    )
}


def _in_fold(fold: int, of: int) -> Column:
    """Check whether a document belongs to the given fold.

    Folds are assigned by the CRC32 of ``doc_id``, so they are stable as the corpus grows. Null ids
    belong to no fold.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
