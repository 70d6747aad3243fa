"""Predefined corpus queries with the signature ``query(spark, data_dir) -> DataFrame``.

``data_dir`` contains the tables ``documents``, ``labels``, ``pages`` and ``embeddings`` as
``<name>.parquet``. Tokenizer files are loaded from the directory set in ``TOKENIZER_DIR``.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, struct

from cellmeter.llm import (
    exact_dedup,
    language,
    mixing,
    neighbours,
    packing,
    simhash,
    token_files,
    toxicity,
    url_filter,
)
from cellmeter.llm.tokenizing import Vocabulary
from cellmeter.llm.url_filter import ALLOW, BLOCK, UrlRule
from cellmeter.sources.files import Files
from cellmeter.sources.scratch import scratch_folder

SOURCE_WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
SEQUENCE_TOKENS = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
END_ID_IN_SEQUENCES = 1
END_ID_IN_FILES = 2
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)

# Minimum amount of compressed text that justifies the overhead of a separate task.
_MIN_BYTES_PER_TASK = 2 << 20


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all documents, repartitioning if the corpus is too small for one split per core."""
    docs = read(spark, data_dir, "documents")
    num_tasks = (
        Files(spark, data_dir).size(f"{data_dir}/documents.parquet")
        // _MIN_BYTES_PER_TASK
    )
    return (
        docs.repartition(num_tasks)
        if 1 < num_tasks <= spark.sparkContext.defaultParallelism
        else docs
    )


def load_vocabulary(
    spark: SparkSession, end_id: int, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the tokenizer vocabulary used by these queries."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(spark, Path(directory, TOKENIZER_FILE), end_id)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    sizes = mixing.count_words(read_documents(spark, data_dir))
    weights = mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS)
    allocations = mixing.allocate_copies(
        sizes, mixing.plan_mix(sizes, weights, max_epochs=MAX_EPOCHS)
    )
    sampled_words = (col("copies") * col("row.size")).alias("taken")
    return allocations.select(
        "row.doc_id",
        "row.size",
        "source_size",
        "target",
        sampled_words,
        "row.source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to its host's junk rate."""
    pages = read(spark, data_dir, "pages")
    labelled = pages.select(
        "page_id", "url", url_filter.junk_label(col("html")).alias("bad")
    )
    return url_filter.classify_urls(labelled, URL_RULES)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its near-duplicate group."""
    docs = read_documents(spark, data_dir)
    groups = simhash.find_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, using a model trained with a 20% holdout."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, read(spark, data_dir, "labels").filter(~is_held_out))
    predicted = (col("score") >= 0.5).cast("int")
    return toxicity.score(docs, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset and checksum."""
    output_dir = scratch_folder(spark, "tokens")
    vocabulary = load_vocabulary(spark, END_ID_IN_FILES, tokenizer_dir)
    token_files.write_tokens(read(spark, data_dir, "documents"), vocabulary, output_dir)
    tokens = token_files.read_tokens(spark, output_dir)
    return tokens.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the language of every document and page. Each row has a ``doc_id`` or ``page_id``."""
    docs = read_documents(spark, data_dir)

    def build_key(doc_id: Column, page_id: Column) -> Column:
        return struct(
            doc_id.cast("long").alias("doc_id"), page_id.cast("long").alias("page_id")
        )

    doc_evidence = language.extract_document_evidence(
        docs, build_key(col("doc_id"), lit(None))
    )
    pages = read(spark, data_dir, "pages")
    page_evidence = language.extract_page_evidence(
        pages, build_key(lit(None), col("page_id"))
    )
    predictions = language.detect_languages(
        doc_evidence.unionByName(page_evidence), language.train(docs)
    )
    return predictions.select("key.*", "lang", "confidence", "accepted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each ``vec_id`` divisible by 20."""
    vectors = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors, vectors.filter(col("vec_id") % 20 == 0), k=20
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 4,096-token training sequences and return each piece's placement."""
    vocabulary = load_vocabulary(spark, END_ID_IN_SEQUENCES, tokenizer_dir)
    pieces = packing.tokenize_and_split(
        read_documents(spark, data_dir), vocabulary, SEQUENCE_TOKENS
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical copy among its exact duplicates, ignoring whitespace."""
    groups = exact_dedup.find_exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


EXACT_COPIES_SQL = r"""
WITH hashed AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER ranked AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER ranked = 1 AS kept, text_sha256
FROM hashed
WINDOW ranked AS (PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id)
"""
