from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import AddedToken, Regex, Tokenizer, normalizers, pre_tokenizers

from tests.llm.corpora import token_ids, tokenizer
from velolake.llm import tokens
from velolake.llm.batches import split_by_size
from velolake.llm.word_borders import get_word_boundaries

FRAGMENTS = [*"aB1 \n\t.,'!<|é字 ́Σ", "  ", "\n\n", "'s", "word", "<|endoftext|>"]
TEXTS_STRATEGY = st.lists(
    st.one_of(st.text(), st.lists(st.sampled_from(FRAGMENTS)).map("".join)),
    min_size=1,
    max_size=5,
)


@cache
def encoder(file):
    return tokens.Encoder(tokenizer(file).to_str())


def encode_to_lists(encoder, texts):
    chunks = encoder.encode([pa.record_batch({"text": texts})], 7)
    return [
        text_ids.tolist()
        for _, ids, offsets in chunks
        for text_ids in np.split(ids, offsets[1:-1])
    ]


@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_cached_word_encoding_matches_full_text_encoding(file, texts):
    assert encode_to_lists(encoder(file), texts) == [
        token_ids(file, text, 7) for text in texts
    ]


def test_word_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokens, "_MAX_REMEMBERED_BYTES", 0)
    for text in ("one two three", "two four"):
        assert encode_to_lists(encoder("byte_bpe_50k.json"), [text]) == [
            token_ids("byte_bpe_50k.json", text, 7)
        ]


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(tokenizer("byte_bpe_50k.json").to_str())
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    text = "First, second.\nThird"
    assert encode_to_lists(tokens.Encoder(prefix_space_tokenizer.to_str()), [text]) == [
        [*prefix_space_tokenizer.encode(text).ids, 7]
    ]


def altered(file, added=(), **steps):
    custom_tokenizer = Tokenizer.from_str(tokenizer(file).to_str())
    custom_tokenizer.add_tokens(list(added))
    for name, step in steps.items():
        setattr(custom_tokenizer, name, step)
    return custom_tokenizer


PHRASE_PRE_TOKENIZER = pre_tokenizers.Split(
    Regex(r"new york|\w+|[^\w\s]+"), "removed", invert=True
)
TOKENIZER_EDGE_CASES = {
    "a replaced phrase": (
        "byte_bpe_50k.json",
        {"normalizer": normalizers.Replace("New York", "NYC")},
    ),
    "a phrase kept whole": (
        "word_bpe_49k.json",
        {"pre_tokenizer": PHRASE_PRE_TOKENIZER},
    ),
    "a token that takes the next space": (
        "byte_bpe_50k.json",
        {"added": [AddedToken("<mask>", rstrip=True)]},
    ),
    "a token that spans any spacing": (
        "word_bpe_49k.json",
        {"added": [AddedToken("new york", normalized=True)]},
    ),
    "a token that minds case": (
        "word_bpe_49k.json",
        {"added": [AddedToken("York", normalized=False)]},
    ),
}


@pytest.mark.parametrize(
    ("file", "changes"), TOKENIZER_EDGE_CASES.values(), ids=TOKENIZER_EDGE_CASES
)
def test_edge_case_tokenizers_match_full_text_encoding(file, changes):
    custom_tokenizer = altered(file, **changes)
    texts = ["In New York, <mask> it is", "New\nYork", "York york", ""]
    expected = [
        [*custom_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_to_lists(tokens.Encoder(custom_tokenizer.to_str()), texts) == expected


@cache
def splitting_at_punctuation():
    steps = normalizers.Sequence([normalizers.NFKD(), normalizers.Lowercase()])
    custom_tokenizer = altered(
        "word_bpe_49k.json",
        normalizer=steps,
        pre_tokenizer=pre_tokenizers.BertPreTokenizer(),
    )
    assert get_word_boundaries(custom_tokenizer.to_str()).is_uncased
    return custom_tokenizer, tokens.Encoder(custom_tokenizer.to_str())


@settings(deadline=None, max_examples=300)
@given(texts=TEXTS_STRATEGY)
def test_bert_pre_tokenizer_with_normalizers_matches_full_text_encoding(texts):
    reference, caching_encoder = splitting_at_punctuation()
    assert encode_to_lists(caching_encoder, texts) == [
        [*reference.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


@pytest.mark.parametrize(
    ("file", "is_uncased"), [("byte_bpe_50k.json", False), ("word_bpe_49k.json", True)]
)
def test_standard_tokenizers_split_at_word_boundaries_but_not_inside_added_tokens(
    file, is_uncased
):
    boundaries = get_word_boundaries(tokenizer(file).to_str())
    assert [boundaries.cuts[tuple(pair)] for pair in (b"a ", b"a,", b"ab", b"t|")] == [
        True,
        True,
        False,
        False,
    ]
    assert boundaries.is_uncased == is_uncased


def test_split_by_size_respects_limit_unless_single_item_exceeds_it():
    assert list(split_by_size(np.array([0, 2, 3, 9, 0, 1, 4, 1]), 5)) == [
        (0, 3),
        (3, 4),
        (4, 7),
        (7, 8),
    ]
    assert list(split_by_size(np.array([], int), 5)) == []
