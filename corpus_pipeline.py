"""Pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py <data folder> <output folder>

The data folder contains the `documents`, `labels` and `benchmark` Parquet tables. Each stage reads the full output of
the previous one and is materialized to shared storage before the next starts, so losing an executor only requires
recomputing part of one stage. All stages process texts of any length without truncation, treat null text as empty,
accept null ids, and return empty output for empty input. Filter stages preserve extra columns regardless of name.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from velolake.llm import decontamination, quality, simhash, toxicity
from velolake.llm.corpus import read_table
from velolake.llm.queries import pack_documents, score_quality
from velolake.session import build_session
from velolake.sources.scratch import materialized


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored as toxic by language models trained on the labelled documents.

    A score equal to the threshold counts as toxic. Null and empty texts are kept, and duplicate rows are kept or
    dropped together. Nothing is dropped unless the labels include both classes.
    """
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality, given their text and site.

    The site is derived from `url` when usable, falling back to source and language. Documents with a probability of
    exactly 0.5 are kept. Null, empty and other texts with no words are dropped. A null source or language falls back
    to the parent level's prior. Duplicate rows are kept or dropped together.
    """
    return quality.drop_low_quality(
        docs, score_quality(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate near duplicates, identical texts and duplicate rows, keeping the row with the lowest id per group.

    Null and blank texts form one group. Null ids sort last, and only one row is kept if several share the lowest id.
    """
    return simhash.deduplicate(docs, shingle_words=3, max_distance=2)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are kept, and null or empty items never match. Duplicate rows are kept or dropped together.
    """
    return decontamination.decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=10
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and pack its pieces, with their token ids, into 1,024-token sequences.

    A null or empty text yields only the EOS token, a long text spans multiple sequences, and duplicate rows are each
    packed. Ties between candidate windows go to the fullest one.
    """
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


@materialized
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents. Filter stages preserve extra columns; empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialized(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
