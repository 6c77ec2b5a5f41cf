"""Detect and redact secrets and related credential parts, such as usernames and hosts."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketwood.functions.columns import collection_literal
from basketwood.llm.documents import join_annotations, content_key, map_chunks
from basketwood.storage.scratch import materialize_parquet


class Detector(NamedTuple):
    """A regex whose ``part`` group captures a credential part, which must also match ``check``.

    The pattern must be compatible with both RE2 and Python's ``re``. Matches from a ``weak``
    detector are too common to report on their own.
    """

    kind: str
    role: str
    weak: bool
    pattern: str
    check: str = ""


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_VALUE_CHAR_PATTERN = r"""[^\s"'`,;<>]"""
_HOST_PATTERN = r"[A-Za-z0-9][A-Za-z0-9.-]*[A-Za-z0-9](?::[0-9]+)?"

# This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        False,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}(?P<part>[A-Za-z0-9+/_.=-]+)",
        r".{12}",
    ),
    Detector("access", "identifier", False, r"(?P<part>AKIA[A-Z0-9]{14,})"),
    Detector("hex", "key", False, r"(?P<part>[0-9a-f]{16,})"),
    Detector(
        "password",
        "secret",
        True,
        rf"(?i:pass(?:word|wd|phrase)?|pwd|secret|token|(?:api|access|secret|account)[_-]?key){_ASSIGNMENT_PATTERN}"
        rf"(?P<part>{_VALUE_CHAR_PATTERN}{{4,}})",
    ),
    Detector("password", "secret", True, r"://[^\s/:@]+:(?P<part>[^\s/@]+)@"),
    Detector(
        "opaque",
        "key",
        True,
        r"(?P<part>[A-Za-z0-9+/_-]{32,}={0,2})",
        r"(?=.*[a-z])(?=.+[A-Z])(?=.*[0-9+/])",
    ),
    Detector(
        "identifier",
        "identifier",
        True,
        rf"(?i:user(?:name)?|login|uid|(?:user|client|app|key|account|tenant)[_ -]?(?:id|name))"
        rf"{_ASSIGNMENT_PATTERN}(?P<part>{_VALUE_CHAR_PATTERN}{{2,}})",
    ),
    Detector("identifier", "identifier", True, r"://(?P<part>[^\s/:@]+):[^\s/@]+@"),
    Detector(
        "endpoint", "endpoint", True, rf"://(?:[^\s/@]+@)?(?P<part>{_HOST_PATTERN})"
    ),
    Detector(
        "endpoint",
        "endpoint",
        True,
        rf"(?i:host(?:name)?|server|endpoint){_ASSIGNMENT_PATTERN}(?P<part>{_HOST_PATTERN})",
        r".*[.:]|localhost",
    ),
)

KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))

# The roles that can confirm a weak match of each role. A bare key could be any hash, so it doesn't
# confirm an endpoint.
COMPLEMENTS = {
    "identifier": ["secret", "key"],
    "secret": ["identifier", "endpoint"],
    "key": ["identifier"],
    "endpoint": ["secret"],
}

_BLANK_LINE = re.compile(r"\n[ \t\r]*\n")


def find_secrets(
    documents: DataFrame, max_distance: int = 200, whole_matches: bool = False
) -> DataFrame:
    """Add a ``spans`` column with each finding's ``kind``, ``start`` and ``end`` in code points.

    Strong matches (assignments of long values, access key ids and long hex strings) are always
    reported. A weak match, such as a short password, a username or a host, is reported only if a
    complementary match is within ``max_distance`` code points in the same paragraph.

    By default, a span covers only the value to redact. With ``whole_matches``, strong matches span
    the full regex match, so an assignment starts at its name. This option doesn't affect which
    matches are detected or confirmed.

    Spans are ordered by start, then as in ``KINDS``; spans of different kinds may overlap. Null or
    empty text has no spans. Every row is returned once and evaluated on its own text, even if its
    id is null or duplicated. An existing ``spans`` column is replaced.
    """
    keyed_texts = documents.select(content_key().alias("key"), "text")
    schema = (
        "key struct<id: long, text_hash: long>, scope int, match_start int, start int, end int, "
        "detector int"
    )
    raw_matches = materialize_parquet(map_chunks(keyed_texts, _scan, schema).distinct())

    def get_detector_field(name: str, data_type: str) -> Column:
        values = [getattr(detector, name) for detector in DETECTORS]
        return collection_literal(values, f"array<{data_type}>")[F.col("detector")]

    matches = raw_matches.withColumns(
        {
            "role": get_detector_field("role", "string"),
            "weak": get_detector_field("weak", "boolean"),
        }
    )
    strong_matches = matches.filter(~F.col("weak"))
    if whole_matches:
        strong_matches = strong_matches.withColumn("start", F.col("match_start"))
    findings = strong_matches.union(_confirm_weak_matches(matches, max_distance))
    span = F.struct(
        "start", "detector", "end", get_detector_field("kind", "string").alias("kind")
    )
    spans = F.transform(
        F.sort_array(F.collect_set(span)),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    annotated = join_annotations(
        documents,
        materialize_parquet(findings.groupBy("key").agg(spans.alias("spans"))),
    )
    return annotated.withColumn("spans", F.coalesce("spans", F.array()))


def mask_spans(
    text_column: str = "text", spans_column: str = "spans", mask: str = "[REDACTED]"
) -> Column:
    """Return the text with each span replaced by ``mask``, merging overlapping spans."""

    def redact_text(text: str, spans: list[dict]) -> str:
        segments, cursor = [], 0
        for span in spans:
            if span["start"] >= cursor:
                segments += [text[cursor : span["start"]], mask]
            cursor = max(cursor, span["end"])
        return "".join(segments) + text[cursor:]

    @F.arrow_udf("string")
    def redact_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist(), strict=True)
        return pa.array(
            [text and redact_text(text, spans) for text, spans in rows], texts.type
        )

    # Texts with nothing to mask aren't sent to Python.
    return F.coalesce(
        redact_batch(
            F.when(F.size(spans_column) > 0, F.col(text_column)), spans_column
        ),
        text_column,
    )


def _scan(chunk: pa.RecordBatch) -> dict:
    """Find detector matches in a chunk. An RE2 prefilter limits the texts that Python must scan."""
    texts = chunk["text"].fill_null("")
    hits = np.column_stack(
        [pc.match_substring_regex(texts, detector.pattern) for detector in DETECTORS]
    )
    matches = []
    for row in np.flatnonzero(hits.any(axis=1)):
        text, strong_spans = texts[row].as_py(), set()
        paragraph_breaks = np.array(
            [blank_line.start() for blank_line in _BLANK_LINE.finditer(text)]
        )
        for detector_index in np.flatnonzero(hits[row]):
            detector = DETECTORS[detector_index]
            for match in re.finditer(detector.pattern, text, re.ASCII):
                span = match.span("part")
                if not re.match(detector.check, match["part"]):
                    continue
                if not detector.weak:
                    strong_spans.add(span)
                elif span in strong_spans:
                    continue
                matches.append(
                    (
                        row,
                        paragraph_breaks.searchsorted(span[0]),
                        match.start(),
                        *span,
                        detector_index,
                    )
                )
    rows, *columns = np.array(matches, np.int64).reshape(-1, 6).T
    column_names = "scope", "match_start", "start", "end", "detector"
    return {
        "key": chunk["key"].take(rows),
        **dict(zip(column_names, columns, strict=True)),
    }


def _confirm_weak_matches(matches: DataFrame, max_distance: int) -> DataFrame:
    """Return the weak matches that have a complementary match nearby, using a range join.

    Both sides are keyed by bins of ``max_distance`` code points, so each match is compared only
    with its neighbours, even in a document with a million matches.
    """

    def explode_bins(*positions: Column) -> Column:
        return F.explode(
            F.array_distinct(
                F.array(*(F.floor(position / max_distance) for position in positions))
            )
        )

    start, end = F.col("start"), F.col("end")
    weak_matches = (
        matches.filter("weak")
        .withColumn(
            "stretch",
            explode_bins(start - max_distance, start, end, end + max_distance),
        )
        .withColumn(
            "wanted",
            F.explode(
                collection_literal(COMPLEMENTS, "map<string, array<string>>")[
                    F.col("role")
                ]
            ),
        )
    )
    candidate_complements = matches.select(
        F.struct("key", "scope", "role", "start", "end").alias("other"),
        explode_bins(start, end).alias("other_stretch"),
    )
    other = F.col("other")
    gap = F.greatest(other["start"] - end, start - other["end"])
    join_conditions = [
        F.col("key") == other["key"],
        F.col("scope") == other["scope"],
        F.col("stretch") == F.col("other_stretch"),
        F.col("wanted") == other["role"],
        gap.between(0, max_distance),
    ]
    return weak_matches.join(
        candidate_complements, join_conditions, "left_semi"
    ).select(matches.columns)
