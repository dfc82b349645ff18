"""Toxicity scoring with a subsequence-kernel support vector machine (SVM) trained on labelled sentences.

A sentence's margin is the maximum margin of its words. The kernel matches subsequences with gaps, so it
recognises insults despite inserted letters and different suffixes. A text's score is a logistic function
of its maximum sentence margin and its density of toxic words. The weights of these two features are
calibrated on held-out texts, since a word may be harmless on its own but indicate toxicity when frequent.

Training uses multiple-instance learning (Andrews et al., NIPS 2002). Every sentence of a clean text is
labelled clean. In a toxic text, the highest-scoring sentence is labelled toxic, along with any other that
the current model classifies as toxic. Each step relabels the sentences on the cluster and refits the SVM
on their highest-scoring words.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exp,
    explode,
    greatest,
    least,
    lit,
    pmod,
    regexp_replace,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from boreline.llm.arrays import (
    split_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from boreline.llm.columns import sanitize_text
from boreline.llm.string_kernel import StringSvm, SubsequenceKernel
from boreline.operators.joins import lookup_join
from boreline.sources.scratch import write_snapshot

WordScorer = Callable[[pa.Array], np.ndarray]

_SENTENCE_END = r"[.!?]+\s+|\n"
_SPACE_BETWEEN_SINGLE_LETTERS = r" (?=\p{L}(?!\p{L}))(?<=(?<!\p{L})\p{L} )"
_MAX_WORD_LENGTH = 24
_STEM_LENGTHS = (4, 5, 6, 7)
# Assumed fraction of a toxic stem's occurrences that fall in toxic texts, used in its log-likelihood ratio.
_TELLING_SHARE = 0.95
# Sample weight of a toxic text's top word while the model classifies it as clean. Low, as it may really be clean.
_DOUBTFUL_COST = 0.05
_VARIED_WORDS = 100
_CALIBRATION_FOLDS = 4
# Prior calibration weights for margin, density and intercept, and the regularisation strength of each.
_PRIOR_WEIGHTS = (2.0, 1.0, 0.0)
_PRIOR_STRENGTHS = (10.0, 0.05, 0.05)
_BYTES_AT_ONCE = 1 << 22


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters and size limits.

    Up to ``max_texts`` ids per label are sampled by hash. Each of the ``steps`` iterations mines up to
    ``words_per_step`` words per label for the solver, which uses at most ``landmarks`` of them as its basis.
    """

    max_texts: int = 10_000
    steps: int = 4
    words_per_step: int = 1500
    landmarks: int = 384
    cost: float = 10.0
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``machine`` is the SVM, or None if either label had no training words."""

    machine: StringSvm | None
    calibration: tuple[float, ...] = _PRIOR_WEIGHTS

    def score(
        self, documents: DataFrame, keep: tuple[str, ...] = ("doc_id",)
    ) -> DataFrame:
        """Score each full ``text``, returning the ``keep`` columns, ``score``, ``predicted`` and ``worst_word``.

        ``score`` ranges from 0 to 1, and ``predicted`` is 1 when it is at least 0.5. A text with no letters
        scores 0 and has a null ``worst_word``, as does every text when ``machine`` is None.
        """
        scorer = (
            self.machine.margins
            if self.machine
            else lambda words: np.full(len(words), -np.inf)
        )
        scored = _with_most_toxic_word(
            documents.select(
                *keep, _collapse_spaced_letters(sanitize_text()).alias("text")
            ),
            scorer,
        )
        logit = sum(
            weight * feature
            for weight, feature in zip(
                self.calibration, _calibration_features(), strict=True
            )
        )
        score = when(col("worst_word").isNull(), 0.0).otherwise(1 / (1 + exp(-logit)))
        return scored.select(
            *keep,
            score.alias("score"),
            (score >= 0.5).cast("int").alias("predicted"),
            "worst_word",
        )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on each ``text`` (a sentence or a whole document) whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Null ids and other label values are ignored. Sentences are deduplicated, and a sentence that occurs
    under both labels is treated as clean.
    """
    sentences = write_snapshot(
        _sample_sentences(documents, labels, config.max_texts), toxic=F.sum("toxic")
    )
    if not 0 < (sentences.measures["toxic"] or 0) < sentences.row_count:
        return ToxicityModel(None)

    is_holdout = pmod("document", lit(_CALIBRATION_FOLDS)) == 0
    svm = None
    clean_words = {}
    calibration = _PRIOR_WEIGHTS
    scorer = _fit_stem_scorer(sentences.frame, config.words_per_step)
    for steps_left in reversed(range(config.steps)):
        if svm and not steps_left:
            calibration = _calibrate(sentences.frame.where(is_holdout), scorer)
        train_sentences = (
            sentences.frame.where(~is_holdout) if steps_left else sentences.frame
        )
        toxic_words, hard_negatives = _mine_training_words(
            train_sentences, scorer, config.words_per_step
        )
        clean_words |= hard_negatives
        if toxic_words and clean_words:
            svm = _fit_svm(toxic_words, clean_words, scorer, config)
            scorer = svm.margins
    return ToxicityModel(svm, calibration)


def _fit_svm(
    toxic_words: dict[str, float],
    clean_words: dict[str, float],
    scorer: WordScorer,
    config: TrainingConfig,
) -> StringSvm:
    """Fit the SVM on weighted words, using the most frequent toxic words and the hardest negatives as landmarks.

    The most frequent toxic words are augmented with variants that have an underscore inserted at each
    interior position, so that the model learns to rely on subsequences with gaps.
    """
    clean_margins = dict(
        zip(clean_words, scorer(pa.array(list(clean_words))), strict=True)
    )
    landmarks = list(toxic_words)[: config.landmarks // 2] + sorted(
        clean_words, key=clean_margins.get, reverse=True
    )
    augmented_words = {
        f"{word[:pos]}_{word[pos:]}": toxic_words[word] / len(word)
        for word in list(toxic_words)[:_VARIED_WORDS]
        for pos in range(1, len(word))
    }
    signed_costs = config.cost * np.array(
        [
            *toxic_words.values(),
            *augmented_words.values(),
            *(-cost for cost in clean_words.values()),
        ]
    )
    return StringSvm.fit(
        config.kernel,
        landmarks[: config.landmarks],
        [*toxic_words, *augmented_words, *clean_words],
        signed_costs,
    )


def _calibration_features() -> list[Column]:
    density = sqrt(col("toxic_mass") / greatest("word_count", lit(1)))
    return [greatest("margin", lit(-2.0)), least(10 * density, lit(2.0)), lit(1.0)]


def _calibrate(sentences: DataFrame, scorer: WordScorer) -> tuple[float, ...]:
    """Fit the calibration weights by logistic regression on one row per sampled text.

    Updates use Böhning's bound on the Hessian, so they cannot overshoot.
    """
    document_stats = (
        _with_most_toxic_word(sentences, scorer)
        .groupBy("document")
        .agg(
            *(F.max(name).alias(name) for name in ("toxic", "margin")),
            *(F.sum(name).alias(name) for name in ("toxic_mass", "word_count")),
        )
    )
    rows = np.array(
        document_stats.select("toxic", *_calibration_features()).collect()
    ).reshape(-1, 1 + len(_PRIOR_WEIGHTS))
    labels = rows[:, 0]
    features = rows[:, 1:]
    weights = np.array(_PRIOR_WEIGHTS)
    if len(set(labels)) < 2:
        return _PRIOR_WEIGHTS
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + np.diag(_PRIOR_STRENGTHS)
    )
    for _ in range(2000):
        residuals = labels - 1 / (1 + np.exp(-features @ weights))
        weights += inv_hessian_bound @ (
            features.T @ residuals - (weights - _PRIOR_WEIGHTS) * _PRIOR_STRENGTHS
        )
    return tuple(weights.tolist())


def _collapse_spaced_letters(text: Column) -> Column:
    """Remove the spaces between single letters, so that "d o l t" becomes "dolt"."""
    return regexp_replace(text, _SPACE_BETWEEN_SINGLE_LETTERS, "")


def _sample_sentences(
    documents: DataFrame, labels: DataFrame, max_texts: int
) -> DataFrame:
    """Sample labelled texts and return their distinct sentences as ``text``, ``toxic`` and source ``document``.

    Ids are sampled before the join with the texts, so only the sample is joined.
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).dropna().distinct()
    clean_ids, toxic_ids = (
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_texts)
        for label in (0, 1)
    )
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    sample = lookup_join(texts, clean_ids.union(toxic_ids), ["doc_id"]).withColumn(
        "document", xxhash64("text")
    )
    sentences = sample.withColumn(
        "text", explode(split(_collapse_spaced_letters(col("text")), _SENTENCE_END))
    )
    return sentences.groupBy("text").agg(
        F.min("toxic").alias("toxic"), F.min("document").alias("document")
    )


def _fit_stem_scorer(sentences: DataFrame, limit: int) -> WordScorer:
    """Fit the initial scorer, which flags words whose prefix is significantly overrepresented in toxic texts."""
    partial_counts = sentences.mapInArrow(
        _count_stems, "stem string, toxic long, clean long"
    )
    counts = partial_counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    stems = write_snapshot(counts, toxic=F.sum("toxic"), clean=F.sum("clean"))
    toxic_total, clean_total = (
        (stems.measures[name] or 0) + 1 for name in ("toxic", "clean")
    )
    base_rate = toxic_total / (toxic_total + clean_total)
    toxic_rate = base_rate + (1 - base_rate) * _TELLING_SHARE
    log_likelihood_ratio = col("toxic") * math.log(toxic_rate / base_rate) + col(
        "clean"
    ) * math.log((1 - toxic_rate) / (1 - base_rate))
    top_stems = (
        stems.frame.select("stem", log_likelihood_ratio.alias("evidence"))
        .orderBy(desc("evidence"), "stem")
        .limit(limit)
    )
    return partial(
        _compute_stem_margins, top_stems.toArrow(), math.log(stems.row_count + 1)
    )


def _compute_stem_margins(best: pa.Table, needed: float, words: pa.Array) -> np.ndarray:
    stem_scores = np.append(best["evidence"].to_numpy(), 0.0).clip(min=0)
    stem_indices = [
        pc.index_in(stems, best["stem"].combine_chunks()).fill_null(-1).to_numpy()
        for stems in _extract_stems(words)
    ]
    return stem_scores[stem_indices].max(axis=0) - needed


def _extract_stems(words: pa.Array) -> Iterator[pa.Array]:
    padded = pc.utf8_rpad(words, max(_STEM_LENGTHS))
    return (pc.utf8_slice_codeunits(padded, 0, length) for length in _STEM_LENGTHS)


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
        vocabulary, word_ids, row_indices = _tokenize(batch["text"])
        word_ids, row_indices = np.divmod(
            np.unique_counts(word_ids * len(batch) + row_indices).values, len(batch)
        )
        is_toxic = batch["toxic"].to_numpy()[row_indices] == 1
        toxic_counts, clean_counts = (
            np.bincount(word_ids[mask], minlength=len(vocabulary))
            for mask in (is_toxic, ~is_toxic)
        )
        for stems in _extract_stems(vocabulary):
            by_stem = pa.table(
                {"stem": stems, "toxic": toxic_counts, "clean": clean_counts}
            ).group_by("stem", use_threads=False)
            stem_counts = by_stem.aggregate([("toxic", "sum"), ("clean", "sum")])
            yield from stem_counts.rename_columns(
                ["stem", "toxic", "clean"]
            ).to_batches()


def _mine_training_words(
    sentences: DataFrame, scorer: WordScorer, limit: int
) -> list[dict[str, float]]:
    """Select training examples from the highest-scoring word of each sentence.

    Returns two mappings from word to sample weight: the most frequent words from toxic sentences, and the
    hard negatives from clean sentences.
    """
    scored = write_snapshot(
        _with_most_toxic_word(sentences, scorer).where("worst_word IS NOT NULL")
    )
    toxic_candidates = scored.frame.where("toxic = 1")
    cost = sqrt(count("*")).alias("cost")
    top_per_document = toxic_candidates.groupBy("document").agg(
        F.max(struct("margin", "worst_word")).alias("top")
    )
    weak_positives = (
        top_per_document.where("top.margin <= 0")
        .groupBy("top.worst_word")
        .agg(_DOUBTFUL_COST * count("*"))
    )
    positives = (
        toxic_candidates.where("margin > 0")
        .groupBy("worst_word")
        .agg(cost)
        .union(weak_positives)
    )
    negatives = (
        scored.frame.where("toxic = 0")
        .groupBy("worst_word")
        .agg(cost, F.max("margin").alias("margin"))
    )
    mined_words = [
        dict(
            words.orderBy(desc(sort_column), xxhash64("worst_word"))
            .limit(limit)
            .select("worst_word", "cost")
            .collect()
        )
        for words, sort_column in ((positives, "cost"), (negatives, "margin"))
    ]
    scored.release()
    return mined_words


def _with_most_toxic_word(texts: DataFrame, scorer: WordScorer) -> DataFrame:
    """Replace ``text`` with its maximum word ``margin`` and the first word that reaches it (``worst_word``).

    Also adds ``toxic_mass`` and ``word_count``, which are used to compute the density of toxic words.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _BYTES_AT_ONCE):
            vocabulary, word_ids, row_indices = _tokenize(batch["text"])
            margins = scorer(vocabulary).astype(float)[word_ids]
            max_margins = np.full(len(batch), -np.inf)
            np.maximum.at(max_margins, row_indices, margins)
            max_positions = np.flatnonzero(margins == max_margins[row_indices])
            rows, first_indices = np.unique(
                row_indices[max_positions], return_index=True
            )
            top_word_ids = np.zeros(len(batch), np.int64)
            top_word_ids[rows] = word_ids[max_positions[first_indices]]
            added_columns = {
                "margin": max_margins,
                "worst_word": vocabulary.take(
                    pa.array(top_word_ids, mask=np.isneginf(max_margins))
                ),
                "toxic_mass": np.bincount(
                    row_indices, margins.clip(0, 1), len(batch)
                ).astype(float),
                "word_count": np.bincount(row_indices, minlength=len(batch)),
            }
            yield pa.record_batch(
                {name: batch[name] for name in batch.column_names if name != "text"}
                | added_columns
            )

    added_schema = StructType.fromDDL(
        "margin double, worst_word string, toxic_mass double, word_count long"
    )
    return texts.mapInArrow(
        score_batches, StructType([*texts.drop("text").schema, *added_schema])
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased vocabulary, plus the word id and row index of each word occurrence.

    When non-letter characters split a token, as in "d.o.l.t", both the parts and their concatenation count
    as words.
    """
    tokens = pc.utf8_split_whitespace(texts.cast(pa.string()))
    encoded_tokens = tokens.flatten().dictionary_encode()
    cleaned_tokens = pc.replace_substring_regex(
        pc.utf8_lower(encoded_tokens.dictionary), r"\PL+", " "
    )
    forms = pc.binary_join_element_wise(
        cleaned_tokens, pc.replace_substring(cleaned_tokens, " ", ""), " "
    )
    is_long = pc.greater(pc.utf8_length(cleaned_tokens), _MAX_WORD_LENGTH)
    chunked_forms = pc.replace_substring_regex(
        forms.filter(is_long), rf"[^ ]{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    forms = pc.split_pattern(pc.replace_with_mask(forms, is_long, chunked_forms), " ")

    is_word = pc.not_equal(forms.flatten(), "")
    words = forms.flatten().filter(is_word).dictionary_encode()
    form_counts = np.bincount(
        pc.list_parent_indices(forms).filter(is_word).to_numpy(), minlength=len(forms)
    )
    token_ids = encoded_tokens.indices.to_numpy()
    word_ids = words.indices.to_numpy().astype(np.int64)[
        concat_ranges(
            lengths_to_offsets(form_counts)[token_ids], form_counts[token_ids]
        )
    ]
    row_indices = np.repeat(
        lengths_to_parent_indices(pc.list_value_length(tokens).to_numpy()),
        form_counts[token_ids],
    )
    return words.dictionary, word_ids, row_indices
