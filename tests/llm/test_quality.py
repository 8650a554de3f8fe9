import math
import random

import pytest

from tests.llm.corpora import (
    DOCS_SCHEMA,
    LABELS_SCHEMA,
    random_low_quality_text,
    edge_case_docs,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_records, values
from velolake.llm import quality, queries

EVIDENCE_SCHEMA = "doc_id long, host string, path string, evidence double"


def site(host, path, n_good, n_bad):
    return [(None, host, path, 30.0)] * n_good + [(None, host, path, -30.0)] * n_bad


def score_neutral_docs(spark, evidence_rows, neutral_sites):
    rows = evidence_rows + [
        (doc_id, host, path, 0.0) for doc_id, (host, path) in enumerate(neutral_sites)
    ]
    scores_df = quality.add_site_priors(
        create_df(spark, EVIDENCE_SCHEMA, rows), base_rate=0.5
    ).filter("doc_id IS NOT NULL")
    return [score for _, score in values(scores_df, "doc_id", "score")]


def test_large_sites_keep_observed_rate_and_sparse_sites_shrink_to_prior(
    spark, no_broadcasts
):
    rows = (
        site("news", "a", 950, 50)
        + site("news", "b", 950, 50)
        + site("news", "ads", 5, 95)
    )
    rows += (
        site("spam", "a", 100, 900)
        + site("spam", "b", 100, 900)
        + site("tiny", "a", 0, 1)
    )
    sites = [
        ("news", "a"),
        ("news", "ads"),
        ("news", "new"),
        ("news", None),
        ("spam", "a"),
        ("tiny", "a"),
    ]
    news, ads, new_path, null_path, spam, tiny, unseen, null_host = score_neutral_docs(
        spark, rows, [*sites, ("unseen", "a"), (None, "a")]
    )
    assert (news, ads, spam) == pytest.approx((0.95, 0.05, 0.1), abs=0.05)
    assert new_path == pytest.approx(null_path) == pytest.approx(1905 / 2100, abs=0.01)
    assert unseen == pytest.approx(null_host) == pytest.approx(2105 / 4101, abs=0.001)
    assert spam < tiny < unseen


def test_estimates_prior_strength_from_between_host_variance(spark):
    rng = random.Random(5)
    rows = site("probe", None, 10, 0)
    for host in range(400):
        n_good = rng.binomialvariate(30, rng.betavariate(5, 5))
        rows += site(f"host {host}", None, n_good, 30 - n_good)
    assert score_neutral_docs(spark, rows, [("probe", None)]) == pytest.approx(
        [(10 + 5) / (10 + 10)], abs=0.03
    )


def test_posteriors_match_reference_implementation(spark):
    rng = random.Random(8)
    site_means = {
        (f"h{host}", f"p{path}"): 2 * host - 5 + rng.gauss(0, 2)
        for host in range(6)
        for path in range(3)
    }
    sites = rng.choices(list(site_means), k=300)
    rows = [
        (doc_id, *site, rng.gauss(site_means[site], 3))
        for doc_id, site in enumerate(sites)
    ]
    quality_probs = [1 / (1 + 3 / 7 * math.exp(-row[3])) for row in rows]
    global_rate = (sum(quality_probs) + 1) / (len(quality_probs) + 2)

    def smoothed_mean(probs, prior, strength):
        return (sum(probs) + strength * prior) / (len(probs) + strength)

    def estimate_strength(groups):
        overdispersion = sum(
            (sum(probs) - len(probs) * mean) ** 2 / (len(probs) * mean * (1 - mean)) - 1
            for probs, mean in groups
        )
        return max(sum(len(probs) - 1 for probs, _ in groups) / overdispersion - 1, 1)

    def get_probs(host, paths=("p0", "p1", "p2"), exclude_id=None):
        return [
            quality_probs[n]
            for n, site in enumerate(sites)
            if site[0] == host and site[1] in paths and n != exclude_id
        ]

    def get_sibling_probs(host, path):
        return get_probs(host, {"p0", "p1", "p2"} - {path})

    host_strength = estimate_strength(
        [(get_probs(f"h{host}"), global_rate) for host in range(6)]
    )
    sibling_rates = {
        site: smoothed_mean(get_sibling_probs(*site), global_rate, host_strength)
        for site in site_means
    }
    path_strength = estimate_strength(
        [
            (get_probs(host, [path]), sibling_rates[host, path])
            for host, path in site_means
        ]
    )
    scores_df = quality.add_site_priors(
        create_df(spark, EVIDENCE_SCHEMA, rows), base_rate=0.7
    )
    for (doc_id, host, path, evidence), row in zip(
        rows, values(scores_df, "doc_id", "host_prior", "path_prior", "score")
    ):
        effective_strength = 1 / (
            1 / path_strength + 1 / (host_strength + len(get_sibling_probs(host, path)))
        )
        prior = smoothed_mean(
            get_probs(host, [path], doc_id),
            sibling_rates[host, path],
            effective_strength,
        )
        odds = prior / (1 - prior) * math.exp(evidence)
        expected = (
            doc_id,
            smoothed_mean(
                get_probs(host, exclude_id=doc_id), global_rate, host_strength
            ),
            prior,
            odds / (1 + odds),
        )
        assert row == pytest.approx(expected)


def test_pools_sites_with_similar_rates(spark):
    rows = site("a", "x", 50, 50) + site("b", "x", 50, 50) + site("c", "x", 6, 4)
    assert score_neutral_docs(spark, rows, [("c", "x")]) == pytest.approx(
        [0.505], abs=0.002
    )


def test_extracts_host_and_first_path_segment_from_url(spark):
    urls = [
        "https://WWW.Example.org/blog/1?x=/y/",
        "http://m.example.org/top.html",
        "no url",
        None,
    ]
    sites_df = create_df(spark, "url string", list(zip(urls))).selectExpr(
        quality.URL_HOST, quality.URL_PATH
    )
    assert list(map(tuple, sites_df.collect())) == [
        ("example.org", "blog"),
        ("example.org", ""),
        *[(None, None)] * 2,
    ]


def test_valid_url_takes_precedence_over_source_and_language(spark):
    urls = ["https://www.example.org/blog/1", "no url", None]
    docs_df = create_df(
        spark,
        f"{DOCS_SCHEMA}, url string",
        [(n, "some words", "en", "crawl", url) for n, url in enumerate(urls)],
    )
    labels_df = create_df(spark, LABELS_SCHEMA, [])
    sites = values(queries.score_quality(docs_df, labels_df), "doc_id", "host", "path")
    assert sites == [(0, "example.org", "blog"), (1, "crawl", "en"), (2, "crawl", "en")]
    non_string_url_df = queries.score_quality(
        docs_df.selectExpr("* EXCEPT (url)", "array(1) AS url"), labels_df
    )
    assert values(non_string_url_df, "host", "path") == [("crawl", "en")] * 3


def test_drops_low_quality_and_wordless_docs_but_keeps_other_edge_cases(spark):
    rng = random.Random(6)
    docs = [
        (
            100 + n,
            (
                random_text(rng, size, rng.choice(["north", "south", "east"]))
                if n % 4
                else random_low_quality_text(rng, size)
            ),
            None,
            "a",
        )
        for n, size in enumerate(
            rng.choices([12, 20, 80, 400, 20_000], [9, 9, 9, 9, 1], k=400)
        )
    ]
    labels = [(100 + n, int(n % 4 > 0), None) for n in range(300)]
    labels += [(None, 0, 0), (1, 1, 0), (5, None, 0), (101, 1, 0)]
    corpus_df = with_conflicting_columns(create_df(spark, DOCS_SCHEMA, docs)).union(
        edge_case_docs(spark).filter("doc_id IS DISTINCT FROM -7")
    )
    scores_df = quality.score(
        corpus_df,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
        **queries.DOCUMENT_SITE,
    )
    assert len(collect_records(scores_df.filter("score BETWEEN 0 AND 1"))) == 409
    filtered_df = quality.drop_low_quality(corpus_df, scores_df)
    assert filtered_df.columns == corpus_df.columns
    assert values(filtered_df, "doc_id") == [
        None,
        4,
        5,
        5,
        6,
        6,
        *(100 + n for n in range(400) if n % 4),
    ]


def test_handles_empty_labels_and_empty_documents(spark):
    docs_df = create_df(spark, DOCS_SCHEMA, [(1, "some words")])
    labels_df = create_df(spark, LABELS_SCHEMA, [])
    assert values(
        quality.score(docs_df, labels_df, **queries.DOCUMENT_SITE), "evidence", "score"
    ) == [(0.0, 0.5)]
    assert quality.score(docs_df.limit(0), labels_df, **queries.DOCUMENT_SITE).isEmpty()


def test_predicts_held_out_labels(spark, data_dir, duck):
    duck.register("quality_scores", queries.quality_scores(spark, data_dir).toArrow())
    rates_sql = "SELECT quality, avg(predicted) FROM quality_scores JOIN labels USING (doc_id) WHERE held_out GROUP BY 1"
    positive_rates = dict(duck.sql(rates_sql).fetchall())
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1
