"""Quality rules based on word counts, repetition counts and zstandard compression ratio bands.

Within a corpus, the compression ratio of prose depends mostly on its length. A lower ratio
indicates repetition; a higher one indicates noise or encoded data. Each document is evaluated both
as a whole and in fixed-size chunks, since repetitive and noisy sections can cancel out, and long
prose can mask either.

Valid prose in one corpus can compress like junk in another, so a first pass fits the limits to the
corpus. No text is shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import chain, count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from shelfmart.llm.rows import document_id, text_or_empty

SYMBOL_CHARS = b"#*$%&|<>"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITE_SPACE = b" \t\n\v\f\r"
_WHITE_SPACE_PATTERN = re.compile(b"[%s]" % _WHITE_SPACE)
_SPLIT_CHUNK_BYTES = 1 << 16
_LENGTH_BINS_PER_DOUBLING = 2
_CHUNK_BIN = -1
_RATIO_BINS = 2000
_IQR_PER_STDDEV = 1.349
_METRICS_TYPE = pa.struct(
    {
        **dict.fromkeys((*COUNT_COLUMNS, "n_bytes"), pa.int64()),
        "ratio": pa.float64(),
        "chunk_ratios": pa.list_(pa.float64()),
    }
)


class CompressionBand(NamedTuple):
    """Allowed range of compressed size / original size for a text of ``n_bytes`` UTF-8 bytes."""

    n_bytes: int
    low: float
    high: float


# Wide fallback limits for level 3, used at lengths with too few documents to fit limits.
# Technical prose stays above the lower limits, and base64 exceeds the upper limits from 2 KB.
PROSE_BANDS = (
    CompressionBand(256, 0.38, 1.05),
    CompressionBand(1024, 0.26, 0.82),
    CompressionBand(2048, 0.22, 0.76),
    CompressionBand(8192, 0.17, 0.70),
    CompressionBand(65536, 0.12, 0.66),
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for document quality filtering.

    Limits are interpolated between ``bands`` and clamped to the first or last band outside their
    range. If ``bands`` is unset, :func:`fit_rules` estimates them. If ``chunk_limits`` is unset,
    chunks use the limits for a text of the same length.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Sequence[CompressionBand] | None = None
    level: int = 3
    chunk_bytes: int = 2048
    max_stray_chunk_share: float = 0.3
    chunk_limits: tuple[float, float] | None = None
    max_deviations: float = 3.5
    min_margins: tuple[float, float] = (0.06, 0.10)
    min_fit_documents: int = 20


def _pieces(data: bytes) -> Iterator[bytes]:
    """Yield the text in pieces, splitting at whitespace to keep words intact."""
    start = 0
    while match := _WHITE_SPACE_PATTERN.search(data, start + _SPLIT_CHUNK_BYTES):
        yield data[start : match.start()]
        start = match.start()
    yield data[start:]


def _encode_words(data: bytes) -> np.ndarray:
    """Encode each word as the index of its first occurrence, storing only distinct words as text."""
    words = chain.from_iterable(map(bytes.split, _pieces(data)))
    return np.fromiter(map({}.setdefault, words, count()), np.int64)


def _count_repeated_trigram_words(word_ids: np.ndarray) -> int:
    """Count the words covered by a trigram that occurs more than once."""
    base = len(word_ids)
    bigrams = word_ids[:-2] * base + word_ids[1:-1]
    if base**3 >= 2**63:
        # Re-index the bigrams densely so that adding a third word does not overflow int64.
        bigrams = np.unique(bigrams, return_inverse=True)[1]
    trigrams = bigrams * base + word_ids[2:]
    order = trigrams.argsort()
    trigrams = trigrams[order]
    is_duplicate = trigrams[1:] == trigrams[:-1]
    starts = np.zeros(base + 2, bool)
    starts[2:][order[1:][is_duplicate]] = starts[2:][order[:-1][is_duplicate]] = True
    return int(np.count_nonzero(starts[2:] | starts[1:-1] | starts[:-2]))


def _compute_text_metrics(
    text: str, compressor: zstandard.ZstdCompressor, chunk_bytes: int
) -> tuple:
    def compression_ratio(chunk: bytes) -> float:
        return len(compressor.compress(chunk)) / len(chunk)

    def count_occurrences(characters: bytes) -> int:
        return len(data) - len(data.translate(None, characters))

    data = text.encode()
    word_ids = _encode_words(data)
    lines = [line for line in data.split(b"\n") if line.strip()]
    # The last chunk overlaps the previous one so that all chunks have the same length.
    last_start = len(data) - chunk_bytes
    starts = [*range(0, last_start, chunk_bytes), last_start] if last_start > 0 else []
    return (
        len(word_ids),
        len(text) - count_occurrences(_WHITE_SPACE),
        count_occurrences(SYMBOL_CHARS),
        len(lines) - len(set(lines)),
        _count_repeated_trigram_words(word_ids),
        len(data),
        compression_ratio(data) if data else None,
        [compression_ratio(data[start : start + chunk_bytes]) for start in starts],
    )


def _metrics_column(rules: QualityRules) -> Column:
    level = rules.level
    chunk_bytes = rules.chunk_bytes

    @F.arrow_udf(from_arrow_type(_METRICS_TYPE))
    def measure_texts(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=level, write_content_size=False)
        return pa.array(
            [_compute_text_metrics(t.as_py(), compressor, chunk_bytes) for t in texts],
            _METRICS_TYPE,
        )

    # Mark the UDF nondeterministic so Spark does not duplicate the call in a downstream filter.
    return measure_texts.asNondeterministic()(text_or_empty()).alias("measures")


def _interpolate_limit(n_bytes: Column, knots: Sequence[tuple[int, float]]) -> Column:
    """Interpolate linearly between the knots, with length on a log scale."""
    limit = F.when(n_bytes <= knots[0][0], knots[0][1])
    for (x0, y0), (x1, y1) in pairwise(knots):
        fraction = F.log(n_bytes / x0) / math.log(x1 / x0)
        limit = limit.when(n_bytes <= x1, y0 + (y1 - y0) * fraction)
    return limit.otherwise(knots[-1][1])


def _interpolate_ratio_limits(
    n_bytes: Column, bands: Sequence[CompressionBand]
) -> tuple[Column, Column]:
    lengths, lows, highs = zip(*sorted(bands))
    return _interpolate_limit(n_bytes, list(zip(lengths, lows))), _interpolate_limit(
        n_bytes, list(zip(lengths, highs))
    )


def _base_rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    n_words = metrics["n_words"]
    too_many_repeats = (
        100 * metrics["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    return F.when(n_words < rules.min_words, "too_short").when(
        too_many_repeats, "repeated_words"
    )


def _collect_ratio_histograms(
    docs: DataFrame, rules: QualityRules
) -> dict[int, dict[float, float]]:
    """Collect a compression ratio histogram for each length bin, plus one for chunks.

    The result is small regardless of corpus size.
    """
    distinct_metrics = (
        docs.select(F.xxhash64(text_or_empty()).alias("digest"), _metrics_column(rules))
        .where(
            _base_rejection_reason(F.col("measures"), rules).isNull()
            & (F.col("measures.n_bytes") > 0)
        )
        .select("digest", "measures.n_bytes", "measures.ratio", "measures.chunk_ratios")
        .distinct()
    )

    def build_entry(length_bin: Column, ratio: Column, weight: Column) -> Column:
        # Decimal weights make the sums independent of aggregation order.
        return F.struct(
            length_bin.cast("int").alias("step"),
            F.rint(ratio * _RATIO_BINS).cast("int").alias("cell"),
            weight.cast("decimal(10, 9)").alias("weight"),
        )

    doc_entry = build_entry(
        F.rint(F.log2("n_bytes") * _LENGTH_BINS_PER_DOUBLING), F.col("ratio"), F.lit(1)
    )
    chunk_weight = 1 / F.size("chunk_ratios")
    chunk_entries = F.transform(
        "chunk_ratios",
        lambda ratio: build_entry(F.lit(_CHUNK_BIN), ratio, chunk_weight),
    )
    entries = distinct_metrics.select(
        F.inline(F.array_append(chunk_entries, doc_entry))
    )
    histograms = defaultdict(dict)
    for length_bin, ratio_bin, weight in (
        entries.groupBy("step", "cell").sum("weight").collect()
    ):
        histograms[length_bin][ratio_bin / _RATIO_BINS] = float(weight)
    return histograms


def _estimate_inlier_range(
    histogram: Mapping[float, float], rules: QualityRules
) -> tuple[float, float]:
    ratios, weights = zip(*sorted(histogram.items()))
    quartiles = np.quantile(
        ratios, [0.25, 0.5, 0.75], weights=weights, method="inverted_cdf"
    )
    q1, median, q3 = quartiles.tolist()
    stddev = (q3 - q1) / _IQR_PER_STDDEV
    lower_margin, upper_margin = (
        max(rules.max_deviations * stddev, m * median) for m in rules.min_margins
    )
    return median - lower_margin, median + upper_margin


def _adjust_range_to_neighbours(
    length_bin: int, fitted: Mapping[int, tuple[float, float]]
) -> tuple[float, float]:
    """Adjust a length bin's range using two linear fits through its neighbours' limits.

    Near-duplicates of one text can dominate a bin. The fits widen a range that this has narrowed,
    and replace one that it has shifted away from typical prose.
    """
    neighbours = sorted(
        sorted(fitted, key=lambda other: (abs(other - length_bin), other))[1:5]
    )
    if len(neighbours) < 4:
        return fitted[length_bin]
    pairs = neighbours[::2], neighbours[1::2]
    predicted = [
        np.polyval(np.polyfit(pair, [fitted[n] for n in pair], 1), length_bin)
        for pair in pairs
    ]
    (low, high), (lows, highs) = fitted[length_bin], zip(*predicted)
    if min(lows) <= (low + high) / 2 <= max(highs):
        return min(low, max(lows)), max(high, min(highs))
    return min(lows), max(highs)


def _build_bands(
    fitted: Mapping[int, tuple[float, float]],
) -> tuple[CompressionBand, ...]:
    """Build bands for the fitted length bins, using ``PROSE_BANDS`` for adjacent unfitted bins."""
    lengths, *default_limits = zip(*PROSE_BANDS)
    bands = {band.n_bytes: band for band in PROSE_BANDS}
    for length_bin in sorted(
        {length_bin + offset for length_bin in fitted for offset in (-1, 0, 1)}
    ):
        n_bytes = round(2 ** (length_bin / _LENGTH_BINS_PER_DOUBLING))
        if length_bin in fitted:
            limits = _adjust_range_to_neighbours(length_bin, fitted)
        else:
            limits = [
                np.interp(math.log(n_bytes), np.log(lengths), bounds)
                for bounds in default_limits
            ]
        bands[n_bytes] = CompressionBand(n_bytes, *map(float, limits))
    return tuple(sorted(bands.values()))


def fit_rules(docs: DataFrame, rules: QualityRules = QualityRules()) -> QualityRules:
    """Return ``rules`` with ratio limits fitted to ``docs``, or unchanged if ``bands`` is set.

    Each distinct text that passes the count-based rules has weight 1 in its length bin, and another
    weight of 1 split across its chunks. Limits are ``max_deviations`` standard deviations (estimated
    from the IQR) on either side of the median, with ``min_margins`` as the minimum margins relative
    to the median. The upper margin is wider because names, numbers and foreign words raise the ratio
    of valid prose. Bins with fewer than ``min_fit_documents`` texts fall back to ``PROSE_BANDS``.

    This assumes most documents are prose of one kind. Evaluate scripts or genres that compress
    differently in separate calls. For small batches or streaming, fit once on a corpus and reuse
    the result.
    """
    if rules.bands is not None:
        return rules
    fitted = {
        length_bin: _estimate_inlier_range(histogram, rules)
        for length_bin, histogram in _collect_ratio_histograms(docs, rules).items()
        if round(sum(histogram.values())) >= rules.min_fit_documents
    }
    chunk_limits = fitted.pop(_CHUNK_BIN, None)
    return replace(
        rules,
        bands=_build_bands(fitted),
        chunk_limits=rules.chunk_limits or chunk_limits,
    )


def _rejection_reason(metrics: Column, rules: QualityRules) -> Column:
    """Return the first rule a document fails, or null if it passes all of them."""
    low, high = _interpolate_ratio_limits(metrics["n_bytes"], rules.bands)
    chunk_limits = rules.chunk_limits or _interpolate_ratio_limits(
        F.lit(rules.chunk_bytes), rules.bands
    )
    chunk_ratios = metrics["chunk_ratios"]
    outliers = F.filter(chunk_ratios, lambda ratio: ~ratio.between(*chunk_limits))
    return (
        _base_rejection_reason(metrics, rules)
        .when(metrics["ratio"] < low, "repetitive")
        .when(metrics["ratio"] > high, "incompressible")
        .when(
            F.size(outliers) > rules.max_stray_chunk_share * F.size(chunk_ratios),
            "stray_chunks",
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the counts, compression ratio and pass/fail result for each row of ``docs``.

    Words are delimited by ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    ``base_failed`` indicates whether the count-based rules alone reject the document, and
    ``rejection`` names the first failed rule. A value exactly on a limit passes.

    Null text is treated as empty: it has a null ratio and is rejected as too short. Every row is
    evaluated in full against the limits from :func:`fit_rules`, regardless of its id or length.
    Other columns are ignored.
    """
    rules = fit_rules(docs, rules)
    with_metrics = docs.select(document_id(), _metrics_column(rules))
    rejection = F.col("rejection")
    base_failed = rejection.isNotNull() & rejection.isin("too_short", "repeated_words")
    return with_metrics.withColumn(
        "rejection", _rejection_reason(F.col("measures"), rules)
    ).select(
        "doc_id",
        *(f"measures.{name}" for name in COUNT_COLUMNS),
        base_failed.alias("base_failed"),
        rejection.isNull().alias("kept"),
        "rejection",
        "measures.ratio",
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving duplicates and all columns."""
    rules = fit_rules(docs, rules)
    with_metrics = docs.select(F.struct("*").alias("row"), _metrics_column(rules))
    return with_metrics.where(
        _rejection_reason(F.col("measures"), rules).isNull()
    ).select("row.*")
