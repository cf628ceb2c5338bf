"""Encoding texts with the tokenizers library inside a task."""

import json
import re
from collections.abc import Callable
from itertools import pairwise
from string import ascii_letters, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fraudlens.llm.arrays import build_list_array
from fraudlens.llm.memo import MemoizedFunction, encode_in_parts

# Latin letters after at most one space, which the byte-level splitter leaves in one piece.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_MAX_PLAIN_LETTER_CODE_POINT = ord("ɏ")
_MAX_WHITESPACE_CODE_POINT = 0x3000


def build_id_encoder(definition: str) -> Callable[[pa.Array], pa.Array]:
    """The function that gives the ids of whole texts, for a tokenizer defined in JSON.

    A byte-level tokenizer never merges across the end of a word, so each distinct word is encoded
    only once. Any other kind gets the whole texts.
    """
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    may_cut = _find_safe_split_pairs(json.loads(definition))
    added = (token.content for token in tokenizer.get_added_tokens_decoder().values())
    by_word = may_cut.any() and not any(
        _PLAIN_WORD_PATTERN.fullmatch(f"{text}a") for text in added
    )
    spelling = _build_byte_level_char_map()
    merge = tokenizer.model.tokenize

    def ids_of(text: str) -> list[int]:
        # Splitting costs the library twice as much as merging, and a plain word needs none.
        if by_word and _PLAIN_WORD_PATTERN.fullmatch(text):
            return [token.id for token in merge(text.translate(spelling))]
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode(strings: pa.Array) -> pa.Array:
        texts = strings.cast(pa.string()).to_numpy(zero_copy_only=False)
        flat = []
        offsets = [0]
        for text in texts:
            flat += ids_of(text)
            offsets.append(len(flat))
        return build_list_array(np.array(flat, np.int32), np.array(offsets))

    memo = MemoizedFunction(encode)
    return lambda texts: encode_in_parts(texts, may_cut, memo)


def _build_byte_level_char_map() -> list[str]:
    """How the byte-level splitter spells each character that a plain word may hold."""
    speller = ByteLevel(add_prefix_space=False, use_regex=False)
    return [
        speller.pre_tokenize_str(chr(code))[0][0]
        for code in range(_MAX_PLAIN_LETTER_CODE_POINT + 1)
    ]


def _find_safe_split_pairs(definition: dict) -> np.ndarray:
    """The pairs of bytes between which a text may be cut without changing its ids."""
    may_cut = np.zeros((256, 256), bool)
    splitter = definition.get("pre_tokenizer") or {}
    added = definition.get("added_tokens", [])
    if (
        definition.get("normalizer")
        or splitter.get("type") != "ByteLevel"
        or splitter.get("add_prefix_space")
        or not splitter.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added
        )
    ):
        return may_cut

    may_cut[:, list(whitespace.encode())] = True
    may_cut[
        np.ix_(list((ascii_letters + digits).encode()), list(punctuation.encode()))
    ] = True
    for space in filter(str.isspace, map(chr, range(_MAX_WHITESPACE_CODE_POINT + 1))):
        may_cut[space.encode()[-1]] = False
    for token in added:
        for pair in pairwise(token["content"].encode()):
            may_cut[pair] = False
    return may_cut
