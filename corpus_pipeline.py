"""Build training sequences from raw documents: filter, deduplicate, mix and pack.

spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tidevault.llm.co_training import co_train
from tidevault.llm.corpus import read_corpus
from tidevault.llm.mixing import build_default_mix
from tidevault.llm.near_duplicates import drop_near_duplicates
from tidevault.llm.packing import assemble_sequences, pack_documents
from tidevault.llm.repeated_passages import remove_repeated_passages
from tidevault.llm.steps import in_steps, materialize_step
from tidevault.session import build_session
from tidevault.storage.scratch import scratch_path, scratch_scope


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out junk and toxic documents using a classifier co-trained on `docs` and the labels in `sf_dir`."""
    return co_train(docs, read_corpus(spark, sf_dir, "labels")).filter(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first in each near-duplicate group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages of at least 50 bytes that occur in an earlier document, and drop documents emptied as a result."""
    return remove_repeated_passages(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target word count."""
    return build_default_mix(docs).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per training sequence, with its 2048 token IDs and the documents packed into it."""
    return assemble_sequences(in_steps(pack_documents)(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("repeated_passages", cut_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            docs = materialize_step(stage(spark, docs, sf_dir), path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turns a folder's documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the sequences")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output_dir)
