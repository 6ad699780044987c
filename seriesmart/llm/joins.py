"""Join narrow result tables back to wide rows, avoiding task skew and oversized broadcasts.

Rows rejected by a Bloom filter are joined to an empty table, a join that Spark optimises away.
This gives them the same schema as the other rows for any join type, without a shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.bloom import BloomFilter
from seriesmart.sources.files import checkpoint_narrow_rows

# Broadcast threshold in rows. For narrow, fixed-width rows, the default is tens of megabytes.
BROADCAST_ROWS_SETTING = "spark.seriesmart.maxBroadcastRows"
DEFAULT_BROADCAST_ROWS = 400_000

SALT_BUCKETS = 4096


def text_hash(docs: DataFrame) -> Column:
    """Hash the text. With ``doc_id``, this identifies a document despite null or duplicate ids."""
    return F.xxhash64(docs["text"]).alias("text_hash")


def select_keyed_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text``."""
    return docs.select(F.col("doc_id").cast("bigint"), text_hash(docs), "text")


def join_on_document_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a materialised lookup table on ``doc_id`` and ``text_hash``.

    If the table is small enough to broadcast, no documents are shuffled. Otherwise, a Bloom filter
    limits the shuffle to documents whose ids may match.
    """
    lookup = lookup.withColumnsRenamed({"doc_id": "_doc_id", "text_hash": "_text_hash"})
    condition = docs["doc_id"].eqNullSafe(lookup["_doc_id"]) & (
        text_hash(docs) == lookup["_text_hash"]
    )
    if fits_broadcast(lookup):
        return docs.join(F.broadcast(lookup), condition, how)
    bloom = BloomFilter.of(lookup, F.xxhash64(F.col("_doc_id").cast("bigint")))
    may_match = bloom.condition(F.xxhash64(F.col("doc_id").cast("bigint")))
    unmatched = docs.filter(~may_match).join(lookup.limit(0), condition, how)
    return docs.filter(may_match).join(lookup, condition, how).union(unmatched)


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_hash: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join rows with potentially skewed join keys to a materialised lookup table.

    A small table is broadcast. Otherwise, rows are salted using ``salt_hash``, and each lookup row
    is replicated only for the salt values that occur with its key.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    salted = rows.withColumn("_salt", F.pmod(salt_hash, F.lit(SALT_BUCKETS)))
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, keys)
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def sparse_skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: list[str],
    salt_hash: Column,
    how: str = "inner",
) -> DataFrame:
    """Run :func:`skew_join` with a Bloom prefilter to avoid shuffling wide, mostly unmatched rows.

    The join keys must have the same types on both sides, since their hashes are compared.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    may_match = BloomFilter.of(lookup, F.xxhash64(*keys)).condition(F.xxhash64(*keys))
    unmatched = rows.filter(~may_match).join(lookup.limit(0), keys, how)
    return skew_join(rows.filter(may_match), lookup, keys, salt_hash, how).union(
        unmatched
    )


def with_totals(rows: DataFrame, keys: list[str], **aggregates: Column) -> DataFrame:
    """Add group-level aggregates to each row without shuffling a whole group to a single task."""
    totals = rows.groupBy(*keys).agg(
        *(column.alias(name) for name, column in aggregates.items())
    )
    return skew_join(rows, checkpoint_narrow_rows(totals), keys, F.hash(*rows.columns))


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether a materialised DataFrame is within the broadcast row threshold."""
    max_rows = df.sparkSession.conf.get(
        BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS)
    )
    return df.count() <= int(max_rows)
