"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002), matched through anchor points.

Documents with identical fingerprints are collapsed into one node first, so extra copies add no matching cost.
"""

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh64_intdigest

from velolake.llm import anchors
from velolake.llm.batches import Batches, map_batches, chunk_text_batches
from velolake.llm.corpus import ROW_KEY, TEXT_EXPR, repartition_small_input
from velolake.llm.dropping import drop_rows_by_key
from velolake.operators.frames import summarize
from velolake.operators.graphs import connected_components
from velolake.operators.joins import lookup
from velolake.sources.scratch import materialize, materialized

SEED = 42
# The largest batch that cannot overflow the uint16 bit counters.
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of a text: the bitwise majority of the XXH64 hashes of its shingles, including duplicates.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than `shingle_words` words forms a
    single shingle, and a text with no words has fingerprint 0. Tied bits resolve to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * bit_counts > len(hashes)), "little")


@materialized
def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `fingerprint` (a signed bigint) and `component_id`, the minimum `doc_id` in its component.

    Rows are connected, transitively, when their fingerprints are within Hamming distance `max_distance`. `is_first`
    flags the row with the minimum id and its exact duplicates. If several texts share that id, only one is flagged.

    Null and blank texts have fingerprint 0 and are matched like any other. A null id is chosen only if its component
    has no other id. Texts are never truncated. Empty input returns no rows.
    """
    if shingle_words < 1 or max_distance < 0:
        raise ValueError("shingle_words must be positive and max_distance not negative")

    def compute_fingerprints(batches: Batches) -> Iterator[list]:
        for chunk in chunk_text_batches(batches):
            fingerprints = [
                fingerprint(text, shingle_words)
                for text in chunk["text"].view(pa.binary()).to_pylist()
            ]
            yield [
                chunk["doc_id"],
                chunk["row_key"],
                np.array(fingerprints, np.uint64).view(np.int64),
            ]

    texts = repartition_small_input(
        docs.selectExpr(
            "bigint(doc_id)", f"{ROW_KEY} AS row_key", f"{TEXT_EXPR} AS text"
        )
    )
    hashed_docs = materialize(
        map_batches(
            texts, compute_fingerprints, "doc_id long, row_key string, fingerprint long"
        )
    )
    canonical_expr = "min(struct(doc_id IS NULL AS nameless, doc_id, row_key)) AS first"
    nodes = materialize(
        summarize(hashed_docs, ["fingerprint"], canonical_expr, "count(*) AS n")
    )
    edges = materialize(
        anchors.find_near_duplicate_edges(nodes.select("fingerprint"), max_distance)
    )

    # Most fingerprints are singletons with no edges, so exclude them from the component aggregation.
    components = connected_components(
        edges.selectExpr("explode(array(src, dst)) AS id").distinct(), edges
    )
    matched = nodes.join(
        components.toDF("fingerprint", "label"), "fingerprint", "left"
    ).filter("n > 1 OR label IS NOT NULL")
    matched = materialize(
        matched.selectExpr(
            "fingerprint", "first", "coalesce(label, fingerprint) AS label"
        )
    )
    canonical = lookup(
        matched.drop("first"),
        summarize(matched, ["label"], "min(first) AS first"),
        ["label"],
    )
    return lookup(hashed_docs, canonical.drop("label"), ["fingerprint"]).selectExpr(
        "doc_id",
        "row_key",
        "fingerprint",
        "coalesce(first.doc_id, doc_id) AS component_id",
        "coalesce(first.row_key, row_key) = row_key AS is_first",
    )


def deduplicate(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the minimum `doc_id` in each near-duplicate group, preserving all columns.

    Ties between rows with the same id and text are broken arbitrarily.
    """
    duplicates = near_duplicates(docs, shingle_words, max_distance).filter(
        "NOT is_first"
    )
    return drop_rows_by_key(docs, duplicates, repeats_too=True)
