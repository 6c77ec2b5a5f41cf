"""Document quality scoring with k-nearest neighbours over latent semantic analysis (LSA) vectors."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketwood.llm.documents import annotate, map_chunks, deduplicate_by_id
from basketwood.llm.words import mix64, mark_run_starts, split_words, hash_strings
from basketwood.storage.scratch import materialize_parquet

# Approximate number of entries per block of the cosine similarity matrix.
_BLOCK_CELLS = 1 << 20

# Similarities within this tolerance are ties, so rounding error can't affect neighbour selection.
_TOLERANCE = 1e-9

# Exponent applied to similarities when weighting, so a few close neighbours outweigh many far ones.
_SHARPNESS = 4

_REPETITION = np.uint64(0)


class QualityModel(NamedTuple):
    """Labelled training embeddings, with the vocabulary and projection used to embed new texts."""

    terms: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector per text, or a zero vector if it has no in-vocabulary terms."""
        return _l2_normalize(np.sqrt(_count_terms(texts, self.terms)) @ self.projection)

    def score(self, documents: DataFrame, neighbours: int = 25) -> DataFrame:
        """Add a ``score`` column: the similarity-weighted mean label of the nearest neighbours.

        Each full text is compared with every training vector, and ties for the k-th neighbour are
        all included. A text with no positive cosine similarity, such as a null or empty one, gets
        the mean training label, or 0.5 if there are no labels. Scoring depends only on the text
        and needs no shuffle. An existing ``score`` column is overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(tuple(self))

        def score_texts(texts: pa.Array) -> dict:
            model = QualityModel(*broadcast_model.value)
            return {"score": model.vote(model.embed(texts), neighbours)}

        return annotate(documents, score_texts, "score double")

    def vote(self, embeddings: np.ndarray, neighbours: int) -> np.ndarray:
        """Compute weighted k-NN scores for unit vectors, one block at a time."""
        if not len(self.labels):
            return np.full(len(embeddings), 0.5)
        scores = np.full(len(embeddings), self.labels.mean())
        kth_index = max(len(self.labels) - neighbours, 0)
        block_size = max(1, _BLOCK_CELLS // len(self.labels))
        for start in range(0, len(embeddings), block_size):
            similarities = embeddings[start : start + block_size] @ self.vectors.T
            cutoffs = (
                np.partition(similarities, kth_index, axis=1)[:, kth_index] - _TOLERANCE
            )
            rows, neighbour_indices = np.nonzero(
                similarities > np.maximum(cutoffs, _TOLERANCE)[:, None]
            )
            weights = similarities[rows, neighbour_indices] ** _SHARPNESS
            total_weight = np.bincount(rows, weights, len(similarities))
            weighted_sum = np.bincount(
                rows, weights * self.labels[neighbour_indices], len(similarities)
            )
            np.divide(
                weighted_sum,
                total_weight,
                out=scores[start : start + block_size],
                where=total_weight > 0,
            )
        return scores.round(9)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_labelled: int = 10_000,
    max_terms: int = 1024,
    dimensions: int = 48,
) -> QualityModel:
    """Fit a model on at most ``max_labelled`` labelled documents, sampled by a hash of their ids.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label``. The ``max_terms`` terms with the
    highest document frequency in the sample are TF-IDF weighted and reduced to ``dimensions`` by
    truncated SVD. These three limits bound the data collected to the driver and later broadcast.

    Null ids and labels are ignored. For duplicate ids, labels are averaged and the maximum text
    is used.
    """
    valid_labels = labels.select(
        "doc_id", F.col(label).cast("double").alias("label")
    ).dropna()
    texts = documents.select("doc_id", "text")
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id"), "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    sample = deduplicate_by_id(
        materialize_parquet(texts.join(F.broadcast(sampled_labels), "doc_id"))
    )

    by_term = map_chunks(
        sample, _count_document_frequencies, "term long, texts long"
    ).groupBy("term")
    doc_frequencies = by_term.agg(F.sum("texts").alias("texts")).orderBy(
        F.desc("texts"), "term"
    )
    terms = np.sort(doc_frequencies.limit(max_terms).toArrow()["term"].to_numpy())

    def vectorize(texts: pa.Array) -> dict:
        return {"counts": list(_count_terms(texts, terms).astype(np.float32))}

    training_data = (
        annotate(sample, vectorize, "counts array<float>").drop("text").toArrow()
    )
    training_data = training_data.sort_by("doc_id")
    counts = (
        pc.list_flatten(training_data["counts"])
        .to_numpy()
        .reshape(len(training_data), len(terms))
    )
    projection = _fit_lsa_projection(counts, dimensions)
    return QualityModel(
        terms,
        projection,
        _l2_normalize(np.sqrt(counts) @ projection),
        training_data["label"].to_numpy(),
    )


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the term hashes, plus the document index and hash index of each term occurrence.

    Each word yields three terms: its lowercase form, its word shape, and the shape bigram it forms
    with the previous word. A shape encodes casing and trailing punctuation. A word identical to the
    previous one yields only a repetition marker, which is the same for all words.
    """
    words = split_words(texts)
    vocabulary = words.vocabulary
    doc_indices = words.owners()
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    punctuation = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shapes = hash_strings(punctuation.dictionary)[punctuation.indices.to_numpy()]
    for case_predicate in (pc.utf8_is_lower, pc.utf8_is_upper, pc.utf8_is_title):
        shapes = mix64(
            shapes + case_predicate(vocabulary).to_numpy(zero_copy_only=False)
        )
    shapes, shape_codes = np.unique(shapes, return_inverse=True)
    shape_codes = shape_codes[words.codes]

    bigram_ends = np.flatnonzero(~mark_run_starts(doc_indices))
    is_repeat = words.codes[bigram_ends] == words.codes[bigram_ends - 1]
    bigrams = (
        mix64(shapes)[shape_codes[bigram_ends - 1]] + shapes[shape_codes[bigram_ends]]
    )
    bigrams = pa.array(np.where(is_repeat, _REPETITION, bigrams)).dictionary_encode()
    non_repeats = np.delete(np.arange(len(doc_indices)), bigram_ends[is_repeat])
    hashes = (
        hash_strings(pc.utf8_lower(vocabulary)),
        shapes,
        bigrams.dictionary.to_numpy(),
    )
    bigram_codes = bigrams.indices.to_numpy() + len(vocabulary) + len(shapes)
    return (
        np.concatenate(hashes).view(np.int64),
        np.concatenate(
            [
                doc_indices[non_repeats],
                doc_indices[non_repeats],
                doc_indices[bigram_ends],
            ]
        ),
        np.concatenate(
            [
                words.codes[non_repeats],
                shape_codes[non_repeats] + len(vocabulary),
                bigram_codes,
            ]
        ),
    )


def _count_document_frequencies(chunk: pa.RecordBatch) -> dict:
    hashes, doc_indices, codes = _extract_terms(chunk["text"])
    terms, term_indices = np.unique(hashes, return_inverse=True)
    pairs = np.sort(term_indices[codes] * len(chunk) + doc_indices)
    return {
        "term": terms,
        "texts": np.bincount(pairs[mark_run_starts(pairs)] // len(chunk)),
    }


def _count_terms(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    hashes, doc_indices, codes = _extract_terms(texts)
    columns = pc.index_in(hashes, pa.array(terms)).fill_null(len(terms)).to_numpy()
    width = len(terms) + 1
    counts = np.bincount(
        doc_indices * width + columns[codes], minlength=len(texts) * width
    )
    return counts.reshape(len(texts), width)[:, :-1]


def _fit_lsa_projection(counts: np.ndarray, dimensions: int) -> np.ndarray:
    """Return the IDF-weighted projection from square-root term counts to the top LSA components."""
    idf = 1 + np.log((1 + len(counts)) / (1 + np.count_nonzero(counts, axis=0)))
    tfidf = _l2_normalize(np.sqrt(counts) * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(np.float64))
    return idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(counts))]


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.divide(vectors, norms, out=vectors, where=norms > 0)
