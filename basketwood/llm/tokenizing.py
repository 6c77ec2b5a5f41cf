"""Executor-side encoding of text to token IDs, using a ``tokenizers`` definition.

A standard byte-level BPE model can be converted to a table of merge ranks, which lets ``tiktoken``
produce the same IDs several times faster. Other tokenizers, and texts unsuitable for this fast
path, fall back to the ``tokenizers`` library.
"""

import json
from functools import cached_property
from pathlib import Path

import numpy as np
import tiktoken
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

ID_TYPE = np.dtype("<u4")

# The pre-tokenization regex that a byte-level tokenizer applies before BPE merges.
_PRE_TOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Pre-tokens much longer than this can overflow the stack of the ``tiktoken`` regex engine.
_LONG_RUN_CHARS = 5_000


class TaskTokenizer:
    """A tokenizer loaded from a JSON file, broadcast, and initialized lazily in each task."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._definition = spark.sparkContext.broadcast(definition)
        ranks = _ranks(Tokenizer.from_str(definition), config["model"])
        self._ranks = ranks and spark.sparkContext.broadcast(ranks)

    def encode(self, text: str) -> bytes:
        """Encode text as a packed array of ``ID_TYPE`` token IDs, without adding special tokens."""
        if (
            self._ranks
            and not _has_long_run(text)
            and not any(map(text.__contains__, self._added))
        ):
            token_ids = self._by_ranks.encode_to_numpy(text, disallowed_special=())
        else:
            token_ids = self._as_defined.encode(text, add_special_tokens=False).ids
        return np.asarray(token_ids, ID_TYPE).tobytes()

    @cached_property
    def _by_ranks(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "ranks",
            pat_str=_PRE_TOKEN_PATTERN,
            mergeable_ranks=self._ranks.value,
            special_tokens={},
        )

    @cached_property
    def _as_defined(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


def _has_long_run(text: str) -> bool:
    ends = range(_LONG_RUN_CHARS, len(text), _LONG_RUN_CHARS)
    return any(
        len(text[end - _LONG_RUN_CHARS : end].strip().split(" ", 1)) < 2 for end in ends
    )


def _ranks(tokenizer: Tokenizer, model: dict) -> dict[bytes, int] | None:
    """Return ``tiktoken`` merge ranks (token bytes to ID), or None if the model is incompatible.

    Merging by lowest ID is equivalent to the model's BPE if IDs increase in merge order and every
    token encodes to itself.
    """
    splitter = tokenizer.pre_tokenizer
    if (
        not isinstance(splitter, ByteLevel)
        or splitter.add_prefix_space
        or not splitter.use_regex
    ):
        return None
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        tokenizer.normalizer
        or model["type"] != "BPE"
        or any(map(model.get, unsupported_options))
    ):
        return None

    # Byte-level BPE maps the space and non-printable bytes to code points starting at U+0100.
    escaped_bytes = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    byte_map = dict(enumerate(escaped_bytes, start=256))
    vocabulary = model["vocab"]
    merge_ids = [vocabulary["".join(pair).replace(" ", "")] for pair in model["merges"]]
    if merge_ids != sorted(set(merge_ids)) or len(vocabulary) != 256 + len(merge_ids):
        return None
    if any(len(tokens) != 1 for tokens in map(tokenizer.model.tokenize, vocabulary)):
        return None
    return {
        token.translate(byte_map).encode("latin-1"): rank
        for token, rank in vocabulary.items()
    }
