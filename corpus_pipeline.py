"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DELIVERY OUTPUT

Each stage takes a Spark session, the remaining documents, and the input directory. All but the
last return rows of ``documents`` unchanged, including any extra columns. An empty input produces
an empty result.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    crc32,
    input_file_block_start,
    input_file_name,
    length,
    monotonically_increasing_id,
    struct,
)

from martwright import build_session, scratch_scope
from martwright.llm import jobs
from martwright.llm.language import filter_by_language
from martwright.llm.mixing import apply_mix
from martwright.llm.packing import pack_pieces
from martwright.llm.quality_model import filter_by_quality
from martwright.llm.simhash import drop_near_duplicates
from martwright.sources.scratch import keeps_only_result

# Number of curriculum phases. Packing reorders pieces only within a phase.
CURRICULUM_PHASES = 4


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled input documents and drop the rows it rejects.

    Scores depend only on the text, so duplicate rows are kept or dropped together. Null and empty
    texts are scored by the bias term. If there are no usable labels, all rows are kept.
    """
    model = jobs.fit_quality(
        *(jobs.read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    )
    return filter_by_quality(docs, model, jobs.QUALITY_THRESHOLD)


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the corpus's languages.

    The model is trained on ``lang``, but filtering ignores a row's own label, even if null or wrong.
    """
    return filter_by_language(docs, jobs.fit_languages(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest doc_id in each group (nulls last)."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times and sort the result into training order.

    A null source is treated as a separate source, and a null text has a word count of zero.
    """
    return apply_mix(docs, jobs.plan_curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids``, ``sequence_id`` and sequence ``offset``.

    A document is packed once per occurrence, and a null text yields only the end token. Training
    order is the input's file order, then row order; sequence ids follow it by phase.
    """
    # Spark pads file numbers to five digits only, so "part-100000" would sort before "part-20000".
    file = input_file_name()
    sort_key = struct(
        length(file), file, input_file_block_start(), monotonically_increasing_id()
    )
    pieces = jobs.build_training_pieces(
        docs.select("doc_id", "text", sort_key.alias("turn"))
    )
    packed = pack_pieces(
        pieces, jobs.SEQUENCE_TOKENS, ["turn", "piece"], CURRICULUM_PHASES
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", remove_near_duplicates),
    ("mix_sources", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    return _run_stages(spark, sf_dir, STAGES)


@keeps_only_result
def _run_stages(spark: SparkSession, sf_dir: str, stages: list) -> DataFrame:
    """Run the stages, materialize the last one's result as Parquet, then clean up its input."""
    *upstream_stages, (_, stage) = stages
    if upstream_stages:
        return stage(spark, _run_stages(spark, sf_dir, upstream_stages), sf_dir)
    return stage(spark, jobs.read_table(spark, sf_dir, "documents"), sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "delivery", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces, in training order")
    args = parser.parse_args()
    with scratch_scope():
        pieces = run(build_session(), args.delivery)
        pieces.orderBy("sequence_id", "offset").write.parquet(args.output)


if __name__ == "__main__":
    main()
