"""Positional inverted index with phrase and proximity search, using only built-in Spark functions.

    <folder>/postings/    a `term`, `doc` and `position` for every word; each segment is sorted by `term_bucket`
    <folder>/lexicon/     the `count` of each `term`
    <folder>/sizes/       the `count` of each `term_bucket`
    <folder>/_layout      the number of buckets used to store the segments; written last as a commit marker

The index is partitioned by document, as in large search engines: each task writes its documents to one segment.
Even the most frequent term's posting list is therefore spread across all segments, and lists are intersected per
segment, so postings are not shuffled to build the index or verify a match. Any number of phrase sets can be searched
without rereading the texts, and searches skip Parquet pages for terms that are not in the query.
"""

from dataclasses import dataclass
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from velolake.llm.corpus import ROW_KEY, TEXT_EXPR, repartition_small_input
from velolake.llm.segments import SEGMENT, Layout, colocated_joins
from velolake.operators.frames import summarize
from velolake.operators.joins import estimate_size_bytes, lookup
from velolake.sources.files import Files
from velolake.sources.scratch import materialize, materialized, allocate_scratch_path

# Match anything except ASCII control characters, whitespace and punctuation. These are listed individually
# because Java uses a lookup table for single characters but tests ranges sequentially.
_WORD_PATTERN = (
    "[^"
    + "".join(rf"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)
_ALPHABET = "abcdefghijklmnopqrstuvwxyz"

_POSTINGS_SCHEMA = "term string, doc bigint, position int, term_bucket int, segment int"
# Terms are hashed into 65,536 buckets. End-of-row sentinel postings use a separate bucket that sorts first.
_TERM_BUCKET = "hash(term) & 65535"
_ROW_END_BUCKET = -1
# Page skipping only uses the term bucket, so other statistics are not worth collecting.
_NO_STATISTICS_OPTIONS = {
    "parquet.size.statistics.enabled": "false",
    **{
        f"parquet.column.statistics.enabled#{column}": "false"
        for column in ("term", "doc", "position", "segment")
    },
}

# Broadcast threshold (size on disk) for tables derived from the phrases, which do not grow with the corpus.
MAX_BROADCAST_BYTES = 16 << 20
# Only skip ranges of unneeded term buckets that hold at least this fraction of all postings. For smaller ranges,
# evaluating the predicate on every posting costs more than reading and discarding the range.
_MIN_SKIPPED_FRACTION = 0.03
# To verify matches, a task holds one key for each 64-word block that contains a candidate.
_POSITION_BLOCK_BITS = 6


@dataclass(frozen=True)
class InvertedIndex:
    """An index's persisted tables, plus the `sizes` of its term buckets (at most 65,536) for scan planning."""

    postings: DataFrame
    lexicon: DataFrame
    sizes: dict[int, int]
    layout: Layout


def extract_terms(text: str) -> str:
    """Return a SQL expression that splits text into words and lowercases ASCII letters."""
    return f"transform({_extract_words(text)}, word -> {_ascii_lower('word')})"


def build_index(docs: DataFrame, folder: str) -> InvertedIndex:
    """Write a posting for every word in every row, along with term frequencies, to a new folder.

    `doc` is a surrogate key, so rows with duplicate or null ids remain distinct. Each row ends with a sentinel posting
    whose term is the row key; null or empty texts have only this posting. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    rows = repartition_small_input(docs.select("doc_id", "text"))
    layout = Layout.of(rows)
    texts = rows.selectExpr(
        "monotonically_increasing_id() AS doc",
        f"{ROW_KEY} AS row_key",
        f"{TEXT_EXPR} AS text",
    )
    words = texts.selectExpr(
        "* EXCEPT (text)",
        f"posexplode(array_append({_extract_words('text')}, '')) AS (position, word)",
    )
    postings = words.selectExpr(
        "*", f"if(word = '', row_key, {_ascii_lower('word')}) AS term"
    ).selectExpr(
        "term",
        "doc",
        "position",
        f"if(word = '', {_ROW_END_BUCKET}, {_TERM_BUCKET}) AS term_bucket",
    )
    # Clustering terms by a short hash allows a radix sort with few passes; sorting the strings would not.
    postings = postings.sortWithinPartitions(
        col("term_bucket") - _ROW_END_BUCKET
    ).selectExpr("*", SEGMENT)
    postings = layout.write(postings, f"{folder}/postings", _NO_STATISTICS_OPTIONS)

    postings.filter(f"term_bucket > {_ROW_END_BUCKET}").groupBy(
        "term"
    ).count().write.parquet(f"{folder}/lexicon")
    sizes = summarize(
        _read_lexicon(spark, folder),
        [f"{_TERM_BUCKET} AS term_bucket"],
        "sum(count) AS count",
    )
    sizes.write.parquet(f"{folder}/sizes")
    Files(spark, folder).create(f"{folder}/_layout", str(layout.buckets).encode())
    return open_index(spark, folder)


def open_index(spark: SparkSession, folder: str) -> InvertedIndex:
    """Open an index written by `build_index`. Raise `FileNotFoundError` if it is missing or incomplete."""
    files = Files(spark, folder)
    if not files.exists(f"{folder}/_layout"):
        raise FileNotFoundError(f"{folder} holds no complete index")
    layout = Layout(int(files.read_text(f"{folder}/_layout")))
    sizes = dict(
        spark.read.schema("term_bucket int, count bigint")
        .parquet(f"{folder}/sizes")
        .collect()
    )
    return InvertedIndex(
        layout.read(spark, f"{folder}/postings", _POSTINGS_SCHEMA),
        _read_lexicon(spark, folder),
        sizes,
        layout,
    )


def read_indexed_rows(index: InvertedIndex) -> DataFrame:
    """Return the `doc`, `doc_id`, `row_key` and `n_words` of every indexed row."""
    return index.postings.filter(f"term_bucket = {_ROW_END_BUCKET}").selectExpr(
        "doc",
        "try_cast(substring_index(term, ':', 1) AS bigint) AS doc_id",
        "term AS row_key",
        "bigint(position) AS n_words",
    )


def scan_postings(index: InvertedIndex, terms: DataFrame) -> DataFrame:
    """Return all postings for the given terms, plus any others that bucket pruning does not exclude."""
    query_buckets = {
        bucket for (bucket,) in terms.selectExpr(_TERM_BUCKET).distinct().collect()
    }
    skip_threshold = _MIN_SKIPPED_FRACTION * sum(index.sizes.values())
    predicates = [f"term_bucket > {_ROW_END_BUCKET}"]
    for is_queried, buckets in groupby(sorted(index.sizes), query_buckets.__contains__):
        bucket_range = list(buckets)
        if not is_queried and sum(map(index.sizes.get, bucket_range)) >= skip_threshold:
            predicates.append(
                f"(term_bucket < {bucket_range[0]} OR term_bucket > {bucket_range[-1]})"
            )
    return index.postings.filter(" AND ".join(predicates)).drop("term_bucket")


def search_phrases(
    index: InvertedIndex, phrases: DataFrame, slop: int = 0
) -> DataFrame:
    """Find all occurrences of `phrases`, each given as a unique `phrase` id and an array of `terms`.

    Each occurrence has a `doc`, a `start` inferred from the phrase's rarest term, and the matched `positions`.
    Every other term must be within `slop` words of its expected position, and there must be at least as many
    matched positions as terms. A slop of zero finds exact matches only.

    The posting lists of a phrase's two rarest terms are intersected first, and only the resulting candidates are
    checked against the other lists. Both steps run within each segment. If the phrases are too large to broadcast,
    the first step shuffles its posting lists in a salted join, then repartitions the candidates by segment.
    """
    with colocated_joins(phrases.sparkSession):
        return _find_occurrences(index, phrases, slop)


def broadcast_or_salted_join(rows: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """Broadcast-join a phrase-derived table if its stored size fits `MAX_BROADCAST_BYTES`; otherwise salt the join."""
    side = materialize(side.hint("rebalance"))
    if estimate_size_bytes(side) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(side), key)
    return lookup(rows, side, [key], "inner")


@materialized
def _find_occurrences(index: InvertedIndex, phrases: DataFrame, slop: int) -> DataFrame:
    terms = materialize(_rank_terms_by_rarity(index, phrases))
    offsets = terms.selectExpr(
        "*", f"explode(sequence(gap - {slop}, gap + {slop})) AS shift"
    )
    offsets = offsets.filter("rank > 1 OR shift = 0")
    candidates = index.layout.align(
        broadcast_or_salted_join(_find_candidates(index, offsets), offsets, "lead")
    ).selectExpr(
        "segment",
        "doc",
        "pivot + shift AS position",
        "term",
        "phrase",
        "size",
        "place",
        "pivot + gap - place AS start",
    )
    occurrences = summarize(
        _verify_candidates(candidates, scan_postings(index, terms)),
        ["segment", "doc", "phrase", "size", "start"],
        "size(collect_set(place)) AS places",
        "sort_array(collect_set(position)) AS positions",
    )
    return occurrences.filter("places = size AND size(positions) >= size").select(
        "phrase", "doc", "start", "positions"
    )


def _find_candidates(index: InvertedIndex, places: DataFrame) -> DataFrame:
    """Find each position (`pivot`) of a phrase's rarest term that has the second rarest at an allowed offset.

    Overlapping phrases usually have the same `lead` key, so they share this intersection.
    """
    leads = (
        places.filter("rank <= 2")
        .selectExpr("lead", "rank", "least(size, 2) AS ranks", "term", "shift")
        .distinct()
    )
    pivots = broadcast_or_salted_join(
        scan_postings(index, leads), leads, "term"
    ).selectExpr("segment", "doc", "lead", "position - shift AS pivot", "rank", "ranks")
    candidates = summarize(
        pivots,
        ["segment", "doc", "lead", "pivot"],
        "bit_count(bit_or(rank)) = max(ranks) AS in_both",
    )
    candidates = index.layout.align(candidates.filter("in_both").drop("in_both"))
    return index.layout.write(candidates, allocate_scratch_path(places.sparkSession))


def _verify_candidates(candidates: DataFrame, postings: DataFrame) -> DataFrame:
    """Return the candidate positions that contain the expected term, joining within each segment.

    A hash semi-join first filters to postings in the same position block as a candidate. Its hash table is bounded
    by segment size regardless of the phrase count. The exact sort-merge join sorts only those postings and can spill.
    """
    # Spark packs two int join keys into one long, its fastest key type.
    block_key = f"hash(doc, shiftright(position, {_POSITION_BLOCK_BITS})) AS stretch"
    candidate_blocks = (
        candidates.selectExpr("segment", block_key).distinct().hint("shuffle_hash")
    )
    filtered_postings = postings.selectExpr("*", block_key).join(
        candidate_blocks, ["segment", "stretch"], "left_semi"
    )
    return candidates.join(
        filtered_postings.drop("stretch").hint("merge"),
        ["doc", "position", "segment", "term"],
    )


def _rank_terms_by_rarity(index: InvertedIndex, phrases: DataFrame) -> DataFrame:
    """Return each term's index in its phrase (`place`), rarity `rank` and offset from the rarest term (`gap`).

    Phrases share a `lead` key when they have the same two rarest terms at the same relative offset.
    """
    terms = phrases.selectExpr(
        "phrase", "size(terms) AS size", "posexplode(terms) AS (place, term)"
    )
    frequencies = broadcast_or_salted_join(
        index.lexicon, terms.select("term").distinct(), "term"
    )
    sorted_terms = summarize(
        lookup(terms, materialize(frequencies), ["term"]),
        ["phrase", "size"],
        "sort_array(collect_list(struct(coalesce(count, 0) AS count, term, place))) AS terms",
    )
    rarest = "terms[0]"
    second_rarest = "get(terms, 1)"
    ranked = sorted_terms.filter(f"{rarest}.count > 0").selectExpr(
        "phrase",
        "size",
        f"xxhash64({rarest}.term, {second_rarest}.term, {second_rarest}.place - {rarest}.place) AS lead",
        f"{rarest}.place AS rarest_place",
        "posexplode(terms) AS (before, entry)",
    )
    return ranked.selectExpr(
        "phrase",
        "size",
        "lead",
        "entry.term",
        "entry.place",
        "before + 1 AS rank",
        "entry.place - rarest_place AS gap",
    )


def _read_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("term string, count bigint").parquet(f"{folder}/lexicon")


def _extract_words(text: str) -> str:
    return f"regexp_extract_all({text}, '{_WORD_PATTERN}', 0)"


def _ascii_lower(word: str) -> str:
    """Return SQL that lowercases only ASCII letters. `lower` is much faster, but only safe for all-ASCII words."""
    translated = f"if({word} RLIKE '[A-Z]', translate({word}, '{_ALPHABET.upper()}', '{_ALPHABET}'), {word})"
    return f"if(octet_length({word}) = length({word}), lower({word}), {translated})"
