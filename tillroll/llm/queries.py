"""Corpus reports. Each applies one operator to a full table in the data directory and summarizes the result per row.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding) and ``pages`` (page_id, url), each with the suffix ``.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    lit,
    octet_length,
    sha2,
    sort_array,
)

from tillroll.llm import (
    decontamination,
    embeddings,
    jaccard,
    language,
    licenses,
    packing,
    repeats,
    sharding,
    urls,
)
from tillroll.llm.rows import total_span_length
from tillroll.llm.tokens import count_tokens, resolve_tokenizer_path
from tillroll.runtime import files

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 512
NUM_SHARDS = 24
# Size of a shard record, excluding its text.
RECORD_OVERHEAD_BYTES = 8

SITE_RULES = (
    ("site", "com/", "allow"),
    ("site", "example.com/en/", "block"),
    ("site", "www.example.com/en/", "allow"),
    ("site", "net/es/", "block"),
    ("site", "net/fr/", "block"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document are covered by a benchmark 10-gram, and which items match."""
    index = decontamination.PositionalIndex.build(
        read_table(spark, data_dir, "documents")
    )
    return decontamination.find_contamination(
        index, read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size_as_long("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report license mentions and notices per document. ``score`` is the highest notice containment, or 0 if none."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return licenses.scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size_as_long("mentions").alias("n_base"),
        array_min("mentions.word").alias("first_word"),
        array_max("mentions.word").alias("last_word"),
        format_labels(col("mentions.label")).alias("base_labels"),
        format_labels(concat("mentions.label", "notices.label")).alias("labels"),
        coalesce(array_max("notices.containment"), lit(0.0)).alias("score"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and token counts per document, flagging those over the 512-token limit."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), resolve_tokenizer_path(TOKENIZER_FILE)
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def stratified_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 24 shards with equal row counts, stratified by source.

    ``law`` records that shards are balanced by row count. Adding a shard moves every shard boundary, so
    ``grown_shard`` is always null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = (octet_length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size")
    docs = read_table(spark, data_dir, "documents")
    return sharding.assign_shards(
        docs, NUM_SHARDS, size, crc32(text_bytes).alias("text_crc32")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Training excludes the 20% ``held_out`` split and rows with a null id."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    predictions = language.identify_languages(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents at a Jaccard similarity threshold of 0.75 on five-word shingles."""
    members = jaccard.jaccard_join(read_table(spark, data_dir, "documents")).members
    return members.select("doc_id", "n_shingles", "component_id")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and report removal statistics and the remaining ``text`` per document.

    ``n_bytes`` is the size before removal. The digest covers all remaining bytes, including partial UTF-8 characters.
    """
    return repeats.remove_repeats(
        read_table(spark, data_dir, "documents"), with_text=True
    ).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        _size_as_long("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        "text",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of vectors at a cosine similarity threshold of 0.95, and a representative of each."""
    return embeddings.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to the blocklist patterns."""
    rules = urls.build_rule_table(spark, SITE_RULES + urls.BLOCKLIST_PATTERNS)
    classified = urls.classify_urls(read_table(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict", "pattern")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the sequence and offset of each document piece after packing into 1024-token sequences."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return one row per packed piece, replacing its token ids with a checksum to avoid shuffling them."""
    return packing.pack_pieces(
        build_token_pieces(docs).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def build_token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize each document, append the end-of-document token, and split it into pieces that fit in a sequence."""
    return packing.tokenize_and_split(
        docs, resolve_tokenizer_path(TOKENIZER_FILE), END_OF_DOCUMENT_ID
    )


def _size_as_long(array_col: str) -> Column:
    return F.size(array_col).cast("long")
