"""Linear-time greedy WordPiece token counting, without materializing the tokens."""

import re
from collections import deque
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from basketwood.llm.documents import annotate
from basketwood.llm.words import split_words

# The WordPiece continuation prefix and the SentencePiece word-start prefix.
_CONTINUES, _BEGINS = "##", "▁"

# Treat each punctuation mark and symbol as a separate word.
_WORD_PATTERN = regex.compile(r"[\p{P}\p{S}]|[^\p{P}\p{S}\s]+")

_FIRST_PIECE, _LATER_PIECE, _NOWHERE = 0, 1, -1


class Automaton(NamedTuple):
    """A vocabulary trie with failure links and separate roots for initial and continuation pieces.

    When a node has no edge for the next character, longest-match-first tokenization emits ``pops``
    pieces from the consumed prefix and follows ``failures`` to the node for the remaining suffix.
    """

    edges: list[dict[str, int]]
    failures: list[int]
    pops: list[int]

    @classmethod
    def of(cls, vocabulary: Iterable[str]) -> "Automaton":
        """Build the automaton from tokens in WordPiece notation, such as ``play`` and ``##ing``."""
        edges, terminal_nodes = [{}, {}], set()
        for piece in vocabulary:
            is_continuation = piece.startswith(_CONTINUES) and piece != _CONTINUES
            node = _LATER_PIECE if is_continuation else _FIRST_PIECE
            for char in piece[len(_CONTINUES) * is_continuation :]:
                node = edges[node].setdefault(char, len(edges))
                if node == len(edges):
                    edges.append({})
            terminal_nodes.add(node)

        failures = [_NOWHERE] * len(edges)
        pops = [0] * len(edges)
        queue = deque([_FIRST_PIECE, _LATER_PIECE])
        while queue:
            parent = queue.popleft()
            for char, node in edges[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failures[node], pops[node] = _LATER_PIECE, 1
                    continue
                fallback = failures[parent]
                pop_count = pops[parent]
                while fallback != _NOWHERE and char not in edges[fallback]:
                    fallback, pop_count = failures[fallback], pop_count + pops[fallback]
                if fallback != _NOWHERE:
                    failures[node], pops[node] = edges[fallback][char], pop_count
        return cls(edges, failures, pops)

    def count_pieces(self, word: str) -> int:
        """Return the number of pieces in a word, or 0 if it cannot be tokenized."""
        edges, failures, pops = self
        node, count = _FIRST_PIECE, 0
        for char in word:
            while (next_node := edges[node].get(char)) is None:
                count += pops[node]
                if (node := failures[node]) == _NOWHERE:
                    return 0
            node = next_node
        while node != _LATER_PIECE:
            count += pops[node]
            if (node := failures[node]) == _NOWHERE:
                return 0
        return count


def read_vocabulary(path: str) -> list[str]:
    """Read a vocabulary from a WordPiece file (one token per line) or a SentencePiece ``.model``.

    Single-character SentencePiece tokens are added as both initial and continuation pieces.
    """
    if not path.endswith(".model"):
        return re.findall(r"[^\r\n]+", Path(path).read_text(encoding="utf-8"))
    model = SentencePieceProcessor(model_file=path)
    vocabulary = set()
    for piece_id in range(len(model)):
        if (
            model.is_control(piece_id)
            or model.is_unknown(piece_id)
            or model.is_byte(piece_id)
        ):
            continue
        piece = model.id_to_piece(piece_id)
        text = piece.removeprefix(_BEGINS)
        if text and _BEGINS not in text:
            variants = text, _CONTINUES + text
            vocabulary.update(variants if len(text) == 1 else [variants[text == piece]])
    return sorted(vocabulary)


def count_tokens(documents_df: DataFrame, vocabulary: Iterable[str]) -> DataFrame:
    """Add or overwrite the ``n_words``, ``n_tokens`` and ``n_unknown`` columns.

    Text is split on whitespace, punctuation and symbols, preserving case. Words of any length are
    tokenized longest-match-first; a word that cannot be tokenized counts as one unknown token.
    Null or empty text has zero counts. Rows are counted independently of their IDs, with no
    shuffle. Only the automaton is broadcast, and it has at most one node per vocabulary character.
    """
    automaton_bc = documents_df.sparkSession.sparkContext.broadcast(
        tuple(Automaton.of(vocabulary))
    )

    def count_batch(texts: pa.Array) -> dict:
        count_pieces = Automaton(*automaton_bc.value).count_pieces
        terms = split_words(texts)
        words, pieces, unknown = [], [], []
        for term in terms.vocabulary.to_numpy(zero_copy_only=False):
            counts = [
                *map(
                    count_pieces,
                    [term] if term.isalnum() else _WORD_PATTERN.findall(term),
                )
            ]
            words.append(len(counts))
            pieces.append(sum(counts))
            unknown.append(counts.count(0))
        words, pieces, unknown = map(
            terms.totals, np.array([words, pieces, unknown], np.int64)
        )
        return {"n_words": words, "n_tokens": pieces + unknown, "n_unknown": unknown}

    return annotate(
        documents_df, count_batch, "n_words long, n_tokens long, n_unknown long"
    )
