"""Language identification from whole words, with character n-gram backoff for unseen words."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.llm.documents import annotate, map_chunks
from basketwood.llm.words import (
    Words,
    lengths_to_offsets,
    split_lowercase_words,
    hash_ngrams,
    find_ngram_starts,
    mix64,
    concat_ranges,
    hash_strings,
)
from basketwood.operators.joins import lookup_join
from basketwood.storage.scratch import materialize_parquet

UNDETERMINED = "und"

# Sentinel order for whole-word features. The order of a character n-gram is its length.
_WORD_ORDER = 0

# A feature missing from a language scores this far below the rarest feature's log frequency.
_ABSENCE_PENALTY = 1.0


class LanguageModel(NamedTuple):
    """Sparse per-language weights for word and character n-gram features.

    Feature i has the entries ``bounds[i]:bounds[i + 1]``. An entry's gain is the feature's log
    frequency in one language, minus the baseline score for languages that lack the feature.
    """

    languages: list[str]
    max_order: int
    features: pd.Index
    bounds: np.ndarray
    entry_languages: np.ndarray
    gains: np.ndarray

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add or replace ``lang_pred`` and its confidence ``score``, which ranges from 0 to 1.

        Words are lowercased runs of letters. The prediction is the language with the highest mean
        word score, with ties broken by most training words. ``score`` is its softmax probability,
        with the means scaled by the square root of the word count. Texts that are null or have no
        letters get ``und`` and score 0, as do all texts if the model has no languages. Predictions
        depend only on each row's text and need no shuffle.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(self))

        def predict_chunk(texts: pa.Array) -> dict:
            return LanguageModel(*broadcast_model.value).predict(texts)

        return annotate(documents, predict_chunk, "lang_pred string, score double")

    def predict(self, texts: pa.Array) -> dict:
        """Return the ``lang_pred`` and ``score`` columns for a chunk of texts."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        words = _tokenize(texts)
        total_gains = np.array(
            [words.totals(gains) for gains in self._word_gains(words.vocabulary)]
        )
        logits = total_gains / np.sqrt(np.maximum(words.counts(), 1))
        scores = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        predictions = pa.array(self.languages).take(total_gains.argmax(axis=0))
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, scores, 0.0),
        }

    def _word_gains(self, vocabulary: pa.Array) -> np.ndarray:
        """Score each word per language, backing off to its longest known n-grams if unseen."""
        gains = np.zeros((len(self.languages), len(vocabulary)))
        unscored = np.arange(len(vocabulary))
        for order in (_WORD_ORDER, *range(self.max_order, 0, -1)):
            word_indices, hashes = _features(vocabulary.take(unscored), order)
            feature_ids = self.features.get_indexer(hashes)
            word_indices = word_indices[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_indices, minlength=len(unscored))
            entry_counts = self.bounds[feature_ids + 1] - self.bounds[feature_ids]
            entries = concat_ranges(self.bounds[feature_ids], entry_counts)
            word_indices = np.repeat(word_indices, entry_counts)
            flat_indices = (
                self.entry_languages[entries] * np.int64(len(vocabulary))
                + unscored[word_indices]
            )
            np.add.at(
                gains.reshape(-1),
                flat_indices,
                self.gains[entries] / match_counts[word_indices],
            )
            unscored = unscored[match_counts == 0]
        return gains


def fit_language_model(
    labelled: DataFrame, max_order: int = 5, max_entries: int = 500_000
) -> LanguageModel:
    """Count the words and n-grams of every ``text`` per ``lang``, and keep the most frequent.

    Duplicate rows are counted each time, and rows with a null in either column are ignored.
    Features are pruned at a single relative frequency threshold, the lowest that leaves at most
    ``max_entries`` (feature, language) pairs. This bounds the size of the broadcast model.
    """
    texts = labelled.select("lang", "text").dropna()
    word_counts = map_chunks(
        texts, _count_words, "lang string, text string, count long"
    )
    word_counts = word_counts.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    schema = "lang string, order int, feature long, count long"
    features = word_counts.mapInArrow(partial(_count_features, max_order), schema)
    counts = materialize_parquet(
        features.groupBy("lang", "order", "feature").agg(F.sum("count").alias("count"))
    )

    totals = counts.groupBy("lang", "order").agg(F.sum("count").alias("total"))
    frequencies = lookup_join(counts, totals, ["lang", "order"]).withColumn(
        "log_share", F.log(F.col("count") / F.col("total"))
    )
    entries = (
        _keep_most_frequent(frequencies, max_entries)
        .toArrow()
        .to_pandas()
        .sort_values("feature")
    )

    word_totals = (
        entries[entries["order"] == _WORD_ORDER].groupby("lang")["total"].max()
    )
    languages = sorted(
        set(entries["lang"]), key=lambda lang: (-word_totals.get(lang, 0), lang)
    )
    baselines = (
        entries.groupby("order")["log_share"].transform("min") - _ABSENCE_PENALTY
    )
    hashes, entry_counts = np.unique(entries["feature"], return_counts=True)
    return LanguageModel(
        languages,
        max_order,
        pd.Index(hashes),
        lengths_to_offsets(entry_counts),
        pd.Index(languages).get_indexer(entries["lang"]).astype(np.int32),
        (entries["log_share"] - baselines).to_numpy(np.float32),
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_lowercase_words(texts, r"[^\pL\pM]+")


def _features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. For n-grams, pad both word ends with a space."""
    if order == _WORD_ORDER:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    padded = f" {'  '.join(words.to_numpy(zero_copy_only=False))} "
    char_hashes = mix64(
        np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    )
    starts, word_indices = find_ngram_starts(
        lengths_to_offsets(pc.utf8_length(words).to_numpy() + 2), order
    )
    return word_indices, hash_ngrams(char_hashes, order)[starts].view(np.int64)


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = _tokenize(chunk["text"])
    languages = chunk["lang"].dictionary_encode()
    n_languages = len(languages.dictionary)
    pair_codes = (
        words.codes * n_languages + languages.indices.to_numpy()[words.owners()]
    )
    pair_codes, counts = np.unique(pair_codes, return_counts=True)
    return {
        "lang": languages.dictionary.take(pair_codes % n_languages),
        "text": words.vocabulary.take(pair_codes // n_languages),
        "count": counts,
    }


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Derive the counts of all features from the counts of the distinct words."""
    for batch in batches:
        for lang in batch["lang"].unique():
            words = batch.filter(pc.equal(batch["lang"], lang))
            for order in range(max_order + 1):
                word_indices, hashes = _features(words["text"], order)
                codes, unique_hashes = pd.factorize(hashes)
                counts = np.zeros(len(unique_hashes), np.int64)
                np.add.at(counts, codes, words["count"].to_numpy()[word_indices])
                key_columns = (
                    pa.repeat(key, len(unique_hashes))
                    for key in (lang, pa.scalar(order, pa.int32()))
                )
                yield pa.record_batch(
                    [*key_columns, unique_hashes, counts],
                    ["lang", "order", "feature", "count"],
                )


def _keep_most_frequent(frequencies: DataFrame, max_entries: int) -> DataFrame:
    """Keep at most ``max_entries`` rows, using a frequency histogram to avoid a global sort."""
    bucket_expr = F.floor(F.col("log_share") * -16)
    cumulative_count = 0
    for bucket, count in sorted(frequencies.groupBy(bucket_expr).count().collect()):
        cumulative_count += count
        if cumulative_count > max_entries:
            return frequencies.filter(bucket_expr < bucket)
    return frequencies
