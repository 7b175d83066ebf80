"""Jobs that apply the corpus operators to an input dataset with standard parameters.

A dataset is a directory with ``documents.parquet`` (doc_id, text, lang, source), ``labels.parquet``
(doc_id, quality) and ``embeddings.parquet`` (vec_id, embedding). Each job reports on every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline_outer,
    lit,
    lower,
    lpad,
    octet_length,
    xxhash64,
)

from martwright.llm import language, quality_model
from martwright.llm.licenses import scan_licenses
from martwright.llm.mixing import plan_mix, build_training_order
from martwright.llm.packing import pack_pieces
from martwright.llm.quality_rules import evaluate_quality_rules
from martwright.llm.search import quantize, top_inner_products
from martwright.llm.sharding import assign_shards
from martwright.llm.simhash import near_duplicate_groups
from martwright.llm.texts import word_count
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tokens import split_into_pieces, tokenizer_path
from martwright.operators.joins import lookup_join
from martwright.sources.scratch import keeps_only_result, materialize, new_scratch_path

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
QUALITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 2048
# Storage overhead per record, in addition to its text.
RECORD_BYTES = 16

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id <> v.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 10
"""


@keeps_only_result
def simhash_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's hex SimHash and the lowest doc_id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_table(spark, source, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


@keeps_only_result
def balanced_shards(spark: SparkSession, source: str, shards: int = 40) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts.

    Shard boundaries depend on all documents, so ``grown_shard`` (the assignment after adding one
    more shard) cannot be determined and is always null.
    """
    text = coalesce("text", lit("")).cast("binary")
    records = read_table(spark, source, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + RECORD_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        xxhash64(text).alias("content"),
        lit("bytes").alias("law"),
    )
    sharded = assign_shards(records, shards, col("size"), col("content"), col("doc_id"))
    return sharded.drop("content").withColumn("grown_shard", lit(None).cast("int"))


@keeps_only_result
def nearest_embeddings(
    spark: SparkSession,
    source: str,
    k: int = 10,
    query_every: int = 100,
    scale: int = 1024,
) -> DataFrame:
    """Find the exact top-k matches for each embedding whose id is divisible by ``query_every``."""
    vectors = read_table(spark, source, "embeddings").select(
        "vec_id", quantize("embedding", scale).alias("vector")
    )
    return top_inner_products(
        vectors, vectors.filter(col("vec_id") % query_every == 0), k
    )


def license_findings(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per license notice in a document, or a row of nulls if it has none."""
    scanned = scan_licenses(read_table(spark, source, "documents"))
    return scanned.select("doc_id", inline_outer("licenses"))


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's language. ``held_out`` marks the 25% excluded from training."""
    docs = read_table(spark, source, "documents")
    predictions = language.identify_languages(docs, fit_languages(docs))
    return predictions.select(
        "doc_id", _is_language_holdout().alias("held_out"), "lang_pred", "score"
    )


@keeps_only_result
def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Classify each document's quality. ``held_out`` marks the 20% excluded from training."""
    docs = read_table(spark, source, "documents")
    model = fit_quality(docs, read_table(spark, source, "labels"))
    scored = quality_model.classify_quality(docs, model, QUALITY_THRESHOLD)
    return scored.select(
        "doc_id", _is_quality_holdout().alias("held_out"), "score", "predicted"
    )


@keeps_only_result
def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    return evaluate_quality_rules(read_table(spark, source, "documents")).drop("key")


@keeps_only_result
def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's sampled word count and its first word offset in the curriculum."""
    plan = materialize(plan_curriculum(read_table(spark, source, "documents")))
    first_offsets = (
        build_training_order(plan)
        .groupBy("key")
        .agg(F.min("start").alias("first_start"))
    )
    return lookup_join(plan, first_offsets, "key").drop("positions", "key")


@keeps_only_result
def packed_sequences(
    spark: SparkSession, source: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the sequence, offset and token id checksum for each piece of each document."""
    pieces = build_training_pieces(read_table(spark, source, "documents"), tokenizers)
    metadata = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(metadata, SEQUENCE_TOKENS, ["doc_id", "piece"])


@keeps_only_result
def token_files(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's location and checksum.

    Without a ``target``, the files are written to a scratch directory and deleted afterwards.
    """
    target = target or new_scratch_path(spark)
    tokenizer = tokenizer_path("byte_bpe_50k.json", tokenizers)
    write_token_files(
        read_table(spark, source, "documents"), target, tokenizer, end_id=2
    )
    return (
        read_token_files(spark, target)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(input_dir).rstrip('/')}/{name}.parquet")


def fit_languages(docs: DataFrame) -> language.Prototypes:
    """Fit language prototypes on the documents outside the holdout set."""
    return language.fit_prototypes(docs.filter(~_is_language_holdout()))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality_model.QualityModel:
    """Train the quality classifier on the labels outside the holdout set."""
    return quality_model.train_quality_model(
        docs, labels.filter(~_is_quality_holdout())
    )


def plan_curriculum(docs: DataFrame) -> DataFrame:
    """Plan a mix with the corpus's total word count, cycling mean source weights through 1, 2, 3.

    All sources start at the same weight, and each ramps linearly so that it averages to its mean.
    """
    mean_weight = col("source_rank") % 3 + 1
    return plan_mix(
        docs, word_count("text"), array(lit(2), 2 * mean_weight - 2), max_epochs=3
    )


def build_training_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenize documents at word level, append end token 0, and split them to fit a sequence."""
    tokenizer = tokenizer_path("word_bpe_49k.json", tokenizers)
    return split_into_pieces(docs, tokenizer, end_id=0, capacity=SEQUENCE_TOKENS)


def _is_language_holdout() -> Column:
    return _fold_index(4).eqNullSafe(2)


def _is_quality_holdout() -> Column:
    return _fold_index(5).eqNullSafe(0)


def _fold_index(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
