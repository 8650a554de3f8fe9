"""Determine from a tokenizer's config where text can be split without changing its token ids.

Splitting is allowed only if every step is known to process words independently. Other tokenizers receive unsplit
texts, which is slower but always correct.
"""

import json
import string
from dataclasses import dataclass

import numpy as np

# Normalizers whose effect never crosses the end of an ASCII word.
_CHARACTER_NORMALIZERS = ("NFC", "NFD", "NFKC", "NFKD", "Lowercase")
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}

# Pre-tokenizers that split before whitespace, and between a letter and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_SPACE_PRESERVING_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False},
)
_SPACE_DROPPING_PRE_TOKENIZERS = (
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {"type": "BertPreTokenizer"},
)
# Pre-tokenizers that can safely follow those above because they do not depend on a word's position.
_WORD_PRE_TOKENIZERS = ("ByteLevel", "Digits", "Punctuation", "Split")


@dataclass(frozen=True)
class WordBoundaries:
    """`cuts[a, b]` marks a safe split between bytes a and b. If `is_uncased`, case and spacing do not affect tokens."""

    cuts: np.ndarray
    is_uncased: bool


def get_word_boundaries(tokenizer_json: str) -> WordBoundaries:
    """Return the safe word boundaries for a tokenizer serialized as JSON by the `tokenizers` library."""
    config = json.loads(tokenizer_json)
    can_split = np.zeros((256, 256), bool)
    normalizers = _flatten_steps(config["normalizer"], "normalizers")
    splitter, *remaining_steps = _flatten_steps(
        config["pre_tokenizer"], "pretokenizers"
    ) or [{}]
    is_splittable = (
        all(
            step["type"] in _CHARACTER_NORMALIZERS or step == _WHITESPACE_NORMALIZER
            for step in normalizers
        )
        and _matches_any(
            splitter, _SPACE_PRESERVING_PRE_TOKENIZERS + _SPACE_DROPPING_PRE_TOKENIZERS
        )
        and all(step["type"] in _WORD_PRE_TOKENIZERS for step in remaining_steps)
        and not config["model"].get("dropout")
        and all(
            _is_literal(token, bool(normalizers)) for token in config["added_tokens"]
        )
    )
    if not is_splittable:
        return WordBoundaries(can_split, is_uncased=False)

    added_tokens = [token["content"] for token in config["added_tokens"]]
    for left_chars, right_chars in (
        (string.printable.rstrip(), " \n"),
        (string.ascii_letters, string.punctuation),
    ):
        can_split[
            np.ix_(
                list(left_chars.encode()),
                [ord(char) for char in set(right_chars).difference(*added_tokens)],
            )
        ] = True
    is_uncased = {"type": "Lowercase"} in normalizers and _matches_any(
        splitter, _SPACE_DROPPING_PRE_TOKENIZERS
    )
    return WordBoundaries(
        can_split,
        is_uncased
        and not any(
            token.isspace() or token.strip().isalpha() for token in added_tokens
        ),
    )


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    """Flatten a step and any nested sequences into a list of leaf steps."""
    if step is None:
        return []
    return (
        [
            leaf
            for child in step[children_key]
            for leaf in _flatten_steps(child, children_key)
        ]
        if children_key in step
        else [step]
    )


def _matches_any(step: dict, known_configs: tuple[dict, ...]) -> bool:
    return any(
        all(step.get(name) == value for name, value in config.items())
        for config in known_configs
    )


def _is_literal(token: dict, has_normalizer: bool) -> bool:
    """Return whether an added token matches only its exact characters, regardless of context."""
    return not (
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or (token["normalized"] and has_normalizer)
    )
