"""Report queries that run each operator on a full table in a data directory and summarize it for easy comparison.

Vocabulary files are read from TOKENIZER_DIR. Round-trip reports write their files to `output` if given, and
otherwise to the shared scratch directory, where they are kept until the application exits.
"""

from pyspark.sql import DataFrame, SparkSession

from velolake.llm import (
    decontamination,
    language_id,
    packing,
    quality,
    simhash,
    substring_dedup,
    token_files,
    top_k,
    toxicity,
    warc,
)
from velolake.llm.corpus import read_table
from velolake.sources.scratch import materialize, materialized, allocate_scratch_path

# Documents without a URL use their source as the host and their language as the path.
DOCUMENT_SITE = {"host": "source", "path": "lang"}

_FOLD_HASH = "crc32(string(doc_id))"


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words in each document covered by benchmark 10-grams, and a digest of the matched items."""
    matches = decontamination.contamination(
        *(read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    )
    return matches.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash of 3-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Run `quality.score` with the host and path from each document's `url`, falling back to source and language."""
    return quality.score(
        docs, labels, **quality.resolve_site_exprs(docs, **DOCUMENT_SITE)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's posterior probability of being good, holding out a third of the labels for evaluation."""
    holdout_expr = f"{_FOLD_HASH} % 3 <=> 1"
    train_labels = read_table(spark, data_dir, "labels").filter(f"NOT {holdout_expr}")
    return score_quality(
        read_table(spark, data_dir, "documents"), train_labels
    ).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}D) AS predicted",
        f"score >= {quality.THRESHOLD}D AS keep",
        "evidence",
        "host_prior",
        "path_prior",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk after packing into 1,024-token sequences."""
    return pack_documents(read_table(spark, data_dir, "documents")).drop("ids")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Tokenize documents with byte-level BPE (EOS id 0), pack them, and add a checksum of each chunk's `ids`."""
    return packing.pack(docs, "byte_bpe_50k.json", end_id=0, capacity=1024).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write documents as Simple-8b token files, read them back, and report each document's offset and checksum."""
    folder = output or allocate_scratch_path(spark)
    token_files.write_tokens(
        read_table(spark, data_dir, "documents"), folder, "word_bpe_49k.json", end_id=2
    )
    return token_files.read_tokens(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score, holding out a third of the labels for evaluation."""
    holdout_expr = f"{_FOLD_HASH} % 3 <=> 1"
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_table(spark, data_dir, "labels").filter(f"NOT {holdout_expr}")
    )
    return toxicity.score(docs, model).selectExpr(
        "doc_id",
        f"{holdout_expr} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
        "toxic_log_likelihood",
        "ordinary_log_likelihood",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 10 neighbours of every 100th embedding by quantized inner product, excluding self-matches."""
    vectors = materialize(
        top_k.quantize(read_table(spark, data_dir, "embeddings"), scale=1024)
    )
    return top_k.search(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's predicted language, holding out a fifth of the documents for evaluation."""
    holdout_expr = f"{_FOLD_HASH} % 5 <=> 0"
    docs = read_table(spark, data_dir, "documents")
    predictions = language_id.predict_language(
        docs, language_id.train(docs.filter(f"NOT {holdout_expr}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{holdout_expr} AS held_out", "lang_pred", "score"
    )


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write pages as dictionary-compressed WARC files, read them back, and report each page's record."""
    folder = output or allocate_scratch_path(spark)
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, min_revisit_bytes=0
    )
    records = warc.read_archives(spark, folder)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


@materialized
def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed from each document by 200-byte substring deduplication, and a digest of the rest."""
    return substring_dedup.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=200
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - octet_length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )
