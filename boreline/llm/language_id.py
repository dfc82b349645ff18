"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash
functions and are interleaved, one bit per language in every cell, so a few lookups return the
bitmask of all languages that contain an n-gram. The predicted language is the one that matches the
most n-grams in a text, after correcting for each filter's false positive rate.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    explode,
    expr,
    shiftrightunsigned,
    struct,
)

from boreline.llm.arrays import (
    count_bits_by_group,
    split_batches,
    to_code_points,
    mix64,
)
from boreline.llm.columns import sanitize_text
from boreline.llm.memory import with_memory_release
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import checkpoint_snapshot, write_snapshot

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_NUM_PROBES = 3
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_MAX_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageFilters:
    """A fitted model. Bit ``i`` of each row of ``cells`` belongs to the Bloom filter of ``languages[i]``."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    cells: np.ndarray
    false_positive_rates: np.ndarray

    def identify(self, text: Column) -> Column:
        """Predict the language of each text, returning a struct of ``lang_pred`` and ``score``.

        ``score`` is the fraction of the full text's n-grams that match the language, corrected for false
        positives. Ties go to the language that sorts first. The result is ``und`` with a score of 0 if the
        text is null or has no letters, or if the model has no languages.
        """

        def predict(texts: pa.Array) -> pa.Array:
            chunks = split_batches(
                [pa.record_batch({"text": texts})], "text", _MAX_BATCH_BYTES
            )
            return pa.concat_arrays([self._predict(chunk["text"]) for chunk in chunks])

        # Mark the UDF nondeterministic so Spark does not evaluate it once for a filter and again for the output.
        return arrow_udf(
            predict, "lang_pred string, score double"
        ).asNondeterministic()(text)

    def masks(self, ngrams: np.ndarray) -> np.ndarray:
        """Return a byte-packed bitmask of the matching languages for each n-gram hash."""
        base = ngrams.astype(np.uint32)
        step = (ngrams >> np.uint64(32)).astype(np.uint32)
        index_mask = np.uint32(len(self.cells) - 1)
        probed = [
            self.cells.take((base + np.uint32(probe) * step) & index_mask, axis=0)
            for probe in range(_NUM_PROBES)
        ]
        return np.bitwise_and.reduce(probed)

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        totals = np.zeros((len(texts), 1))
        hits = np.zeros((len(texts), len(self.languages)))
        for ngrams, row_ids in hash_char_ngrams(texts, self.orders):
            totals[:, 0] += np.bincount(row_ids, minlength=len(texts))
            hits += count_bits_by_group(self.masks(ngrams), row_ids, len(texts))[
                :, : len(self.languages)
            ]
        fp_rates = self.false_positive_rates
        hit_rates = (hits / np.maximum(totals, 1) - fp_rates) / np.maximum(
            1 - fp_rates, 1e-9
        )
        hit_rates = np.hstack([hit_rates, np.where(totals > 0, -np.inf, np.inf)])
        best_indices = hit_rates.argmax(axis=1)
        scores = np.where(
            best_indices < len(self.languages), hit_rates.max(axis=1).clip(0, 1), 0.0
        )
        labels = pa.array([*self.languages, UNDETERMINED]).take(best_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def fit_language_filters(
    labelled_df: DataFrame,
    orders: Sequence[int] = (2, 3, 4),
    cell_bits: int = 20,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.2,
) -> LanguageFilters:
    """Fit per-language Bloom filters on the full ``text`` of every row with a non-null ``lang``.

    An n-gram is added to a language's filter if its frequency in that language is at least ``min_rate`` and
    at least ``min_relative_rate`` times its frequency in any other language, which excludes quotations and
    shared boilerplate. The model uses ``2 ** cell_bits`` bits for each of at most
    :data:`MAX_LANGUAGES` languages, regardless of corpus size.
    """
    texts = labelled_df.where(col("lang").isNotNull()).select(
        "lang", sanitize_text().alias("text")
    )
    count_ngrams = with_memory_release(partial(_count_ngrams, tuple(orders)))
    partial_counts = texts.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    counts = write_snapshot(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    ).frame
    totals = checkpoint_snapshot(
        counts.groupBy("lang").agg(F.sum("count").alias("total"))
    )
    if totals.row_count > MAX_LANGUAGES:
        raise ValueError(
            f"found {totals.row_count} languages, but a model holds at most {MAX_LANGUAGES}"
        )

    rate = col("count") / col("total")
    frequent_df = lookup_join(counts, totals, ["lang"]).where(rate >= min_rate)
    max_rate_df = frequent_df.withColumn(
        "highest", F.max(rate).over(Window.partitionBy("gram"))
    )
    filters = _build_bloom_filter_words(
        max_rate_df.where(rate >= min_relative_rate * col("highest")), 1 << cell_bits
    ).toArrow()

    languages = sorted(pc.unique(filters["lang"]).to_pylist())
    cells = np.zeros((1 << cell_bits, -(-len(languages) // 8)), np.uint8)
    fill_ratios = np.zeros(len(languages))
    for index, language in enumerate(languages):
        language_filter = filters.filter(pc.field("lang") == language)
        packed = np.zeros(len(cells) // 64, "<i8")
        packed[language_filter["word"].to_numpy()] = language_filter["bits"].to_numpy()
        bits = np.unpackbits(packed.view(np.uint8), bitorder="little")
        cells[:, index // 8] |= bits << (index % 8)
        fill_ratios[index] = bits.mean()
    return LanguageFilters(
        tuple(languages), tuple(orders), cells, fill_ratios**_NUM_PROBES
    )


def filter_by_language_score(
    documents: DataFrame, model: LanguageFilters, min_score: float = 0.2
) -> DataFrame:
    """Keep documents that score at least ``min_score`` for a known language, preserving all columns."""
    scored_df = documents.select(
        struct("*").alias("row"), model.identify(sanitize_text()).alias("found")
    )
    is_identified = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_df.where(is_identified).select("row.*")


def hash_char_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the character n-gram hashes and their source row indices for each n-gram order.

    Texts are lower-cased and padded at both ends, and each run of non-letters collapses to one separator.
    """
    codes, row_ids = to_code_points(pc.utf8_lower(texts.fill_null("")), " ")
    is_letter = np.strings.isalpha(np.arange(codes.max() + 1, dtype="<u4").view("<U1"))[
        codes
    ]
    keep_mask = is_letter.copy()
    keep_mask[0] = True
    keep_mask[1:] |= is_letter[:-1] | (row_ids[1:] != row_ids[:-1])
    codes = (codes * is_letter)[keep_mask].astype(np.uint64)
    row_ids = row_ids[keep_mask]

    hashes = np.ones(len(codes) + 1, np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = hashes[:-1] * _HASH_MULTIPLIER + codes[order - 1 :]
        if order in orders:
            start_row_ids = row_ids[: len(hashes)]
            within_text = (
                start_row_ids == row_ids[order - 1 :] if order > 1 else codes > 0
            )
            yield mix64(hashes[within_text]), start_row_ids[within_text]


def _count_ngrams(
    orders: tuple[int, ...], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", 64 * _MAX_BATCH_BYTES):
        for language in pc.unique(batch["lang"]):
            chunks = split_batches(
                [batch.filter(pc.equal(batch["lang"], language))],
                "text",
                _MAX_BATCH_BYTES,
            )
            results = [
                np.unique_counts(ngrams)
                for chunk in chunks
                for ngrams, _ in hash_char_ngrams(chunk["text"], orders)
            ]
            ngrams, inverse = np.unique_inverse(
                np.concatenate([result.values for result in results])
            )
            counts = np.bincount(
                inverse, np.concatenate([result.counts for result in results])
            ).astype(np.int64)
            labels = pa.repeat(language, len(ngrams))
            yield pa.record_batch(
                {"lang": labels, "gram": ngrams.view(np.int64), "count": counts}
            )


def _build_bloom_filter_words(ngrams: DataFrame, cell_count: int) -> DataFrame:
    """Return the non-zero 64-bit words of each language's Bloom filter, using the same probes as ``masks``."""
    base = col("gram").bitwiseAND(0xFFFFFFFF)
    step = shiftrightunsigned("gram", 32)
    cell_indices = array(
        *[(base + probe * step) % cell_count for probe in range(_NUM_PROBES)]
    )
    cells = ngrams.select("lang", explode(cell_indices).alias("cell"))
    return cells.groupBy("lang", expr("cell div 64 AS word")).agg(
        expr("bit_or(shiftleft(1L, cell % 64)) AS bits")
    )
