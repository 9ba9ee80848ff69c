"""Language identification with error-correcting output codes.

Each language has a codeword, and each codeword bit has a logistic classifier over hashed byte n-grams
(Dietterich and Bakiri, 1995). The predicted language is the one whose codeword minimizes the loss on the classifier
margins, with each bit weighted by its reliability for that language (Escalera et al., "On the Decoding Process in
Ternary Error-Correcting Output Codes", 2010). Training uses a bounded sample; prediction is one pass with no shuffle.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from creditflow.llm.arrays import RaggedArray, find_runs
from creditflow.llm.hashing import (
    SPACE,
    read_uint64_windows,
    normalize_texts,
    make_translation_table,
)
from creditflow.llm.tasks import map_text, sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 500

_LETTER = r"\p{L}"
_LETTER_TRANSLATION_TABLE = make_translation_table(
    "".join(char for char in map(chr, range(128)) if char not in string.ascii_letters)
)
_NGRAM_SIZES = (2, 3, 4)
_FEATURE_BITS = 17
_NGRAMS_PER_BATCH = 2**14
_SNIPPET_CHARS = 48
_EPOCHS = 3
_BATCH_SNIPPETS = 1000
_LEARNING_RATE = 2.0


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model. ``codewords`` (+1/-1) and ``reliability`` have one row per language, ``weights`` one per feature."""

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    reliability: np.ndarray

    def predict(self, min_odds: float = 2.0) -> Column:
        """Predict the language of column ``text`` as a struct of ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``.

        A prediction is ambiguous unless it is at least ``min_odds`` times as likely as the second-best language and
        more likely than all others combined. Ties go to the first language in code point order. If the text is null or
        has no letters, or the model has no languages, the result is ``und`` with score 0 and is flagged as ambiguous.
        """
        result_type = "lang_pred string, score double, ambiguous boolean"
        return map_text(
            sanitize_text(), lambda texts: self._decode(texts, min_odds), result_type
        )

    def _decode(self, texts: pa.Array, min_odds: float) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        score = np.zeros(len(texts))
        ambiguous = np.ones(len(texts), bool)
        if self.languages:
            has_letters = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            margins = _compute_margins(_extract_ngrams(texts), self.weights)[
                has_letters
            ]
            loss = sum(
                np.logaddexp(0, -bit * margins)
                @ (self.reliability * (self.codewords == bit)).T
                for bit in (1, -1)
            )
            odds = np.exp(loss.min(axis=1, keepdims=True) - loss)
            predictions[has_letters] = np.array(self.languages, object)[
                loss.argmin(axis=1)
            ]
            score[has_letters] = (1 / odds.sum(axis=1)).round(9)
            ambiguous[has_letters] = ((odds * min_odds > 1).sum(axis=1) > 1) | (
                score[has_letters] <= 0.5
            )
        columns = [pa.array(predictions, pa.string()), score, ambiguous]
        return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "ambiguous"])


def fit_language_model(
    train_df: DataFrame, sample_rows: int = 4000, sample_snippets: int = 20_000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``. ``doc_id`` is used only for deterministic sampling.

    About ``sample_rows`` rows are sampled and their full texts split into snippets of up to 48 characters. At most
    ``sample_snippets`` distinct snippets are collected. Both limits are divided equally among the languages. Rows whose
    ``lang`` is null or ``und``, or whose text has no letters, are ignored. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages.
    """
    sample = _sample_snippets(train_df, sample_rows, sample_snippets)
    languages = sorted(set(sample["lang"].to_pylist()))
    codewords = make_codewords(len(languages))
    labels = pc.index_in(sample["lang"], pa.array(languages, pa.string())).to_numpy()
    ngrams = _extract_ngrams(sample["snippet"])
    targets = codewords[labels]
    weights = _fit_classifiers(ngrams, targets)

    correct_counts = np.ones(codewords.shape)
    np.add.at(correct_counts, labels, _compute_margins(ngrams, weights) * targets > 0)
    return LanguageModel(
        languages,
        codewords,
        weights,
        correct_counts / correct_counts.mean(axis=1, keepdims=True),
    )


def filter_by_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows of ``docs`` whose text is unambiguously in one of the model's languages, keeping all columns."""
    return docs.filter(~model.predict()["ambiguous"])


def make_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to five languages, otherwise the best-separated of 100 random codes."""
    if num_languages <= 5:
        splits = np.arange(1, max(2, 2**num_languages // 2))
        return (splits >> np.arange(num_languages)[:, None] & 1) * 2 - 1
    rng = np.random.default_rng(0)
    num_bits = math.ceil(6 * math.log2(num_languages))
    balanced_code = np.tile(np.arange(num_languages)[:, None] % 2 * 2 - 1, num_bits)
    codes = (rng.permuted(balanced_code, axis=0) for _ in range(100))
    return min(
        codes, key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max()
    )


def _sample_snippets(
    train_df: DataFrame, target_rows: int, max_snippets: int
) -> pa.Table:
    """Return a stratified sample of ``lang`` and ``snippet`` rows in deterministic pseudorandom order."""
    valid_df = train_df.select("doc_id", col("lang").cast("string"), "text").filter(
        (col("lang") != UNDETERMINED) & col("text").rlike(_LETTER)
    )
    counts = dict(
        valid_df.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    num_strata = max(len(counts), 1)
    count_by_lang = map_from_arrays(lit(list(counts)), lit(list(counts.values()))).cast(
        "map<string, long>"
    )
    sampled_df = valid_df.filter(
        pmod(xxhash64("doc_id"), count_by_lang[col("lang")]) < target_rows / num_strata
    )

    pattern = rf"(?s)\S.{{0,{_SNIPPET_CHARS - 1}}}(?!\S)|\S{{{_SNIPPET_CHARS}}}"
    snippets = sampled_df.select(
        "lang",
        explode(regexp_extract_all(sanitize_text(), lit(pattern), 0)).alias("snippet"),
    )
    hashed_df = (
        snippets.filter(col("snippet").rlike(_LETTER))
        .distinct()
        .withColumn("order", xxhash64("snippet"))
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("order"))
    sample = (
        hashed_df.withColumn("place", rank)
        .filter(col("place") <= max_snippets // num_strata)
        .toArrow()
    )
    return sample.sort_by([("order", "ascending"), ("lang", "ascending")])


def _extract_ngrams(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the byte 4-gram at each position, after lowercasing and delimiting runs of letters with single spaces."""
    padded = pc.binary_join_element_wise(
        "", pc.utf8_lower(texts.cast(pa.string())), "", " "
    )
    letters = normalize_texts(RaggedArray.from_texts(padded), _LETTER_TRANSLATION_TABLE)
    keep_mask = letters.values != SPACE
    keep_mask |= np.roll(keep_mask, 1)
    keep_mask[letters.starts] = True
    letters = letters.keep(keep_mask)
    ngrams = read_uint64_windows(letters.values).astype(np.uint32)
    for bytes_left in (1, 2, 3):
        ngrams[letters.offsets[1:][letters.lengths >= bytes_left] - bytes_left] &= (
            256**bytes_left - 1
        )
    return RaggedArray(ngrams, letters.offsets)


def _hash_features(ngrams: np.ndarray) -> list[np.ndarray]:
    """Map each position to a feature index with Fibonacci hashing, returning one array per n-gram size."""
    return [
        (ngrams & 256**size - 1) * 0x9E3779B1 >> 32 - _FEATURE_BITS
        for size in _NGRAM_SIZES
    ]


def _compute_length_scale(ngrams: RaggedArray) -> np.ndarray:
    """Return factors that convert per-text sums to means, scaled down for texts shorter than a snippet."""
    return (ngrams.lengths * np.maximum(ngrams.lengths, _SNIPPET_CHARS))[
        :, None
    ] ** -0.5


def _compute_margins(ngrams: RaggedArray, weights: np.ndarray) -> np.ndarray:
    sums = np.zeros((len(ngrams), weights.shape[1]))
    row_idx = ngrams.row_numbers()
    for start in range(0, len(row_idx), _NGRAMS_PER_BATCH):
        batch = slice(start, start + _NGRAMS_PER_BATCH)
        contributions = sum(
            weights.take(features, axis=0)
            for features in _hash_features(ngrams.values[batch])
        )
        run_starts, _ = find_runs(row_idx[batch])
        sums[row_idx[batch][run_starts]] += np.add.reduceat(
            contributions, run_starts, dtype=np.float64
        )
    return sums * _compute_length_scale(ngrams)


def _fit_classifiers(ngrams: RaggedArray, targets: np.ndarray) -> np.ndarray:
    """Fit one logistic regression per column of ``targets`` using AdaGrad."""
    weights = np.zeros((2**_FEATURE_BITS, targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-3)
    for rows in (
        np.array_split(np.arange(len(ngrams)), max(len(ngrams) // _BATCH_SNIPPETS, 10))
        * _EPOCHS
    ):
        batch = ngrams.take(rows)
        residuals = (
            targets[rows]
            * np.exp(-np.logaddexp(0, targets[rows] * _compute_margins(batch, weights)))
            * _compute_length_scale(batch)
        )
        features = np.concatenate(_hash_features(batch.values))
        active_idx = np.flatnonzero(np.bincount(features))
        row_idx = np.tile(batch.row_numbers(), len(_NGRAM_SIZES))
        gradient = np.column_stack(
            [
                np.bincount(features, residual[row_idx])[active_idx]
                for residual in residuals.T
            ]
        )
        squared_grad_sum[active_idx] += gradient**2
        weights[active_idx] += (
            _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum[active_idx])
        )
    return weights
