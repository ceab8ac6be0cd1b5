"""Encode text into compact token id arrays using a ``tokenizers`` definition file."""

import json
import re

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")

# The regex the ByteLevel pre-tokenizer uses to split text before applying merges.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
_MAX_WHITESPACE_RUN = 100_000
_LONG_WHITESPACE_PATTERN = re.compile(rf"(?<!\s)\s{{{_MAX_WHITESPACE_RUN}}}")

# Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to code points from U+0100.
_UNICODE_TO_BYTE = dict(
    enumerate(
        (
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ),
        0x100,
    )
)


class Encoder:
    """Text encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    Plain byte-level BPE vocabularies run on tiktoken, which produces the same ids five times faster. All other
    tokenizers fall back to the ``tokenizers`` library. Special token strings are encoded as special tokens unless
    ``special_as_text`` is set.
    """

    def __init__(self, definition: bytes, special_as_text: bool = False):
        self._definition = definition
        self._special_as_text = special_as_text
        self._tokenizer = None
        self._encoding = _to_tiktoken_encoding(json.loads(definition))

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of the text, without truncation."""
        if self._encoding is None or (
            len(text) >= _MAX_WHITESPACE_RUN and _LONG_WHITESPACE_PATTERN.search(text)
        ):
            return np.array(
                self._library().encode(text, add_special_tokens=False).ids, TOKEN_ID
            )
        allowed_special = set() if self._special_as_text else "all"
        ids = self._encoding.encode_to_numpy(
            text, allowed_special=allowed_special, disallowed_special=()
        )
        return ids.astype(TOKEN_ID, copy=False)

    def _library(self) -> Tokenizer:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_buffer(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            self._tokenizer.encode_special_tokens = self._special_as_text
        return self._tokenizer


def token_bytes(definition: bytes) -> list[bytes]:
    """Return the bytes of each token in a byte-level vocabulary, indexed by token id."""
    bytes_by_id = {
        token_id: _decode_token(token)
        for token, token_id in json.loads(definition)["model"]["vocab"].items()
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def _decode_token(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _to_tiktoken_encoding(definition: dict) -> tiktoken.Encoding | None:
    if not _is_plain_byte_bpe(definition):
        return None
    special_tokens = {
        token["content"]: token["id"] for token in definition["added_tokens"]
    }
    ranks = {
        _decode_token(token): rank
        for token, rank in definition["model"]["vocab"].items()
        if token not in special_tokens
    }
    return tiktoken.Encoding(
        "byte_bpe",
        pat_str=_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )


def _is_plain_byte_bpe(definition: dict) -> bool:
    """Check for byte-level BPE with no text-altering options and ids in merge order, so the ids can serve as ranks."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        return False
    options = [
        definition["normalizer"],
        pre_tokenizer["add_prefix_space"],
        *(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ),
        *(
            token[name]
            for token in definition["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    merged_ids = [
        model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
    ]
    return not any(options) and merged_ids == sorted(set(merged_ids))
