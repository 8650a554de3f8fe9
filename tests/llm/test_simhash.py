import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from tests.llm.corpora import DOCS_SCHEMA, edge_case_docs, edge_case_rows
from tests.support import create_df, values
from velolake.llm import anchors, queries, simhash


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def pairs_within_distance(fingerprints, distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \x0b",
        "One",
        "one TWO",
        "a b c d",
        "É é x\x1cy z",
        "a a a a b",
        edge_case_rows()[3][1],
    ],
    ids=len,
)
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode()) == reference_fingerprint(text)


def test_anchors_are_all_codewords_within_radius_plus_threshold():
    code = anchors.HammingCode(3)
    words = np.arange(128)
    codewords = set(code.homes(words).tolist())
    assert (
        len(codewords) == 16
        and np.bitwise_count(code.homes(words) ^ words).max() == code.radius
    )
    anchor_pairs = set(zip(*(part.tolist() for part in code.anchors(words, 2))))
    assert anchor_pairs == {
        (word, codeword)
        for word in range(128)
        for codeword in codewords
        if (word ^ codeword).bit_count() <= 3
    }
    assert (anchors.SHORT_CODE.copies(2), anchors.LONG_CODE.copies(2)) == (156, 652)


@pytest.mark.parametrize(
    ("distance", "max_residents"), [(2, 2048), (2, 2), (3, 2048), (1, 1)]
)
def test_connected_components_match_brute_force(spark, distance, max_residents):
    rng, fingerprints = random.Random(distance), [0]
    for _ in range(500):
        flip_mask = sum(
            1 << bit
            for bit in rng.sample([*range(64), 0, 31, 62, 63], rng.randint(1, 4))
        )
        fingerprints.append(
            (rng.choice(fingerprints) ^ flip_mask) % 2**64
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    signed = np.unique(np.array(fingerprints, np.uint64)).view(np.int64).tolist()
    edges_df = anchors.find_near_duplicate_edges(
        create_df(spark, "fingerprint long", list(zip(signed))), distance, max_residents
    )
    assert reference_components(signed, values(edges_df)) == reference_components(
        signed, pairs_within_distance(signed, distance)
    )


def test_keeps_one_edge_case_row_per_component(spark):
    components_df = simhash.near_duplicates(edge_case_docs(spark))
    assert values(
        components_df.filter("fingerprint = 0"), "doc_id", "component_id"
    ) == [(1, 1), (2, 1), (3, 1)]
    assert values(components_df.filter("fingerprint <> 0"), "component_id") == [
        None,
        -7,
        4,
        5,
        5,
        6,
        6,
    ]
    null_id_duplicates_df = (
        edge_case_docs(spark)
        .filter("doc_id = 5")
        .selectExpr("bigint(NULL)", "* EXCEPT (doc_id)")
    )
    deduplicated_df = simhash.deduplicate(
        edge_case_docs(spark).union(null_id_duplicates_df)
    )
    assert deduplicated_df.columns == edge_case_docs(spark).columns
    assert values(deduplicated_df, "doc_id") == [None, -7, 1, 4, 5, 6, 6]


def test_handles_skew_from_duplicate_texts(spark, no_broadcasts):
    docs_df = spark.range(4500).selectExpr(
        "id AS doc_id", "if(id % 3 = 2, 'the same text', string(id)) AS text"
    )
    component_sizes = Counter(values(simhash.near_duplicates(docs_df), "component_id"))
    assert (component_sizes[2], len(component_sizes)) == (1500, 3001)


def test_handles_skew_from_duplicate_rows(spark, no_broadcasts):
    ids_df = spark.range(900).selectExpr("if(id % 3 = 0, 0, id) AS doc_id")
    deduplicated_df = simhash.deduplicate(
        ids_df.selectExpr("*", "string(doc_id) AS text", "map('n', doc_id) AS details")
    )
    assert values(deduplicated_df, "doc_id") == [
        n for n in range(900) if n % 3 or not n
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.deduplicate(create_df(spark, DOCS_SCHEMA, [])).isEmpty()


def test_simhash_groups_match_brute_force(spark, data_dir, duck):
    docs = duck.sql("SELECT doc_id, text FROM documents").fetchall()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    components = reference_components(
        fingerprints.values(), pairs_within_distance(set(fingerprints.values()), 2)
    )
    min_doc_ids = {
        components[value]: doc_id
        for doc_id, value in sorted(fingerprints.items(), reverse=True)
    }
    expected = [
        (doc_id, f"{value:016x}", min_doc_ids[components[value]])
        for doc_id, value in sorted(fingerprints.items())
    ]
    assert values(queries.simhash_groups(spark, data_dir)) == expected
