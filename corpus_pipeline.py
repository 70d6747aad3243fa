"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory.
All but the last preserve their input columns. Every stage treats null text as empty, processes
text without truncation and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from cellmeter.llm import exact_dedup, language, mixing, packing, queries, simhash
from cellmeter.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently identified as one of the corpus's labelled languages.

    Texts without letters are dropped. A null ``lang`` or ``source`` does not exclude a document,
    and duplicate rows are kept or dropped together. If no document has a ``lang``, there are no
    training labels and all documents are kept.
    """
    model = language.train(docs)
    return language.filter_by_language(docs, model) if model.languages else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on text, ignoring whitespace. Keep the longest text, then the lowest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each connected component of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match the target source weights.

    Null counts as a source. Upsampled documents keep their original id.
    """
    weights = mixing.assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mix(docs, weights, max_epochs=queries.MAX_EPOCHS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, including every upsampled copy.

    Return one row per chunk, with its token ids and packed position.
    """
    vocabulary = queries.load_vocabulary(spark, queries.END_ID_IN_SEQUENCES)
    chunks = packing.tokenize_and_split(docs, vocabulary, queries.SEQUENCE_TOKENS)
    return packing.pack_pieces(chunks, queries.SEQUENCE_TOKENS).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing to Parquet between stages."""
    (_, first_stage), *remaining_stages = STAGES
    docs = first_stage(spark, queries.read_documents(spark, sf_dir), sf_dir)
    for _, stage in remaining_stages:
        docs = stage(spark, materialize(docs), sf_dir)
    return docs
