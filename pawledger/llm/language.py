"""Span-level language identification for mixed-language text.

A word is a run of letters in a single script. The script limits the candidates to the languages that use it, and
each candidate scores the word by its hashed character n-grams. Viterbi decoding then picks the best language per
word, with a penalty for every language switch, and consecutive words in the same language are merged into spans.

Training is a Spark aggregation over all labelled text. Inference is a single pass with no shuffle.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pawledger.llm.frames import clean_text, with_struct_fields
from pawledger.llm.ragged import RaggedArray, sizes_to_offsets, concat_ranges
from pawledger.llm.workers import Columns, map_batches, map_texts, slice_texts

UNDETERMINED = "und"

# Inclusive code point ranges for each script. All other letters share a single fallback script.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x3FFFD)],
}
NUM_SCRIPTS = len(SCRIPT_RANGES) + 2

# The model is broadcast and takes 256 KiB per language.
BUCKET_BITS = 16
NUM_BUCKETS = 2**BUCKET_BITS
MAX_LANGUAGES = 512

_MAX_NGRAM_LENGTH = 4
_CODE_POINT_LIMIT = 0x40000
_EXCLUDED_SCORE = -1e6
_SCORES_PER_SLICE = 2**25
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start bigint, end bigint, lang string>>"


@dataclass(frozen=True)
class LanguageModel:
    """N-gram bucket log probabilities and script usage flags per language, most frequent language first."""

    languages: list[str]
    log_probabilities: np.ndarray
    uses_script: np.ndarray


def fit_language_model(
    train_df: DataFrame,
    label: str = "lang",
    min_script_share: float = 0.01,
    smoothing: float = 0.05,
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``label``. No other column is read.

    A language uses a script if it accounts for at least ``min_script_share`` of its letters. ``smoothing`` is the
    probability mass spread uniformly over all buckets. Texts without letters contribute nothing, and duplicate rows
    are each counted. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    examples = train_df.select(
        col(label).cast("string").alias("lang"), clean_text().alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in examples.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} values")

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros((len(languages), NUM_BUCKETS + NUM_SCRIPTS), np.int64)
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                lang_counts = counts[languages.index(lang)]
                for words in map(
                    _extract_word_features,
                    slice_texts(batch["text"].filter(pc.equal(batch["lang"], lang))),
                ):
                    lang_counts[:NUM_BUCKETS] += np.bincount(
                        words.buckets.ravel(), minlength=NUM_BUCKETS
                    )
                    np.add.at(lang_counts[NUM_BUCKETS:], words.scripts, words.lengths)
        nonzero = np.flatnonzero(counts)
        yield {"cell": nonzero, "uses": counts.ravel()[nonzero]}

    cells, totals = (
        map_batches(examples, count_features, "cell bigint, uses bigint")
        .groupBy("cell")
        .sum("uses")
        .toArrow()
        .columns
    )
    counts = np.zeros((len(languages), NUM_BUCKETS + NUM_SCRIPTS))
    counts.ravel()[cells.to_numpy()] = totals.to_numpy()
    frequency_order = np.argsort(-counts[:, NUM_BUCKETS:].sum(axis=1), kind="stable")
    bucket_probs, script_shares = (
        part / np.maximum(part.sum(axis=1, keepdims=True), 1)
        for part in np.hsplit(counts[frequency_order], [NUM_BUCKETS])
    )
    log_probabilities = np.log(
        (1 - smoothing) * bucket_probs + smoothing / NUM_BUCKETS
    ).astype(np.float32)
    return LanguageModel(
        [languages[i] for i in frequency_order],
        log_probabilities,
        script_shares >= min_script_share,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 12.0
) -> DataFrame:
    """Add the language ``spans`` of the full text, the primary language ``lang_pred`` and a ``score`` to every row.

    Each span has a ``lang`` and a zero-based, half-open code point range from ``start`` to ``end``. A language switch
    costs ``switch_penalty`` nats. The primary language is the one with the most letters. The score, from 0 to 1, is
    its share of the letters times its probability given those words. Ties go to the language with more training text.

    A text that is null or has no letters is labelled ``und``, with score 0 and no spans, as is every text if the model
    has no languages. Words in a script that no language uses are merged into an adjacent span. Rows are labelled
    independently, so ids may be null or duplicated. Empty input gives empty output. Other columns pass through unless
    an output column has the same name.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    slice_bytes = _SCORES_PER_SLICE // max(len(model.languages), 4)
    labels = map_texts(
        spark,
        lambda texts: _label(texts, broadcast_model.value, switch_penalty),
        _RESULT_SCHEMA,
        slice_bytes,
    )
    return with_struct_fields(docs, labels)


def viterbi(scores: np.ndarray, offsets: np.ndarray, penalty: float) -> np.ndarray:
    """Decode the best state at each step for a batch of sequences, where every state change costs ``penalty``.

    ``scores`` has one row per state, and sequence ``i`` occupies columns ``offsets[i]:offsets[i + 1]``.
    """
    # Reorder the columns to time-major layout, longest sequence first, so each step is a contiguous slice.
    sizes = np.diff(offsets)
    steps = concat_ranges(np.zeros_like(sizes), sizes)
    step_offsets = sizes_to_offsets(np.bincount(steps))
    time_major_idx = step_offsets[steps] + np.repeat(
        np.argsort(np.argsort(-sizes, kind="stable")), sizes
    )
    trellis = np.empty_like(scores)
    trellis[:, time_major_idx] = scores
    step_slices = [
        slice(start, end)
        for start, end in zip(step_offsets.tolist(), step_offsets[1:].tolist())
    ]

    # Forward pass: store the score of the best path into each state, relative to the best path overall.
    prev_scores = np.zeros((len(scores), len(sizes)), scores.dtype)
    for step in step_slices:
        current = trellis[:, step]
        current += prev_scores[:, : current.shape[1]]
        current -= current.max(axis=0)
        prev_scores = np.maximum(current, -penalty)

    states = trellis.argmax(axis=0)
    columns = np.arange(trellis.shape[1])
    next_states = states[:0]
    for step in reversed(step_slices):
        active = slice(step.start, step.start + len(next_states))
        np.copyto(
            states[active],
            next_states,
            where=trellis[next_states, columns[active]] >= -penalty,
        )
        next_states = states[step]
    return states[time_major_idx]


class _WordFeatures(NamedTuple):
    """Word features for a batch of texts. ``buckets`` has a row per n-gram length, a column per letter or word end."""

    starts: RaggedArray
    lengths: np.ndarray
    scripts: np.ndarray
    buckets: np.ndarray


@cache
def _build_character_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build lookup tables indexed by code point: letter flag, script id and lowercase code point.

    The last two are 0 for characters that are neither letters nor marks.
    """
    characters = list(map(chr, range(_CODE_POINT_LIMIT)))
    categories = np.array(
        [unicodedata.category(character)[0] for character in characters]
    )
    is_word_char = np.isin(categories, ["L", "M"])
    scripts = np.full(_CODE_POINT_LIMIT, NUM_SCRIPTS - 1, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), start=1):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    lower_case = np.array(
        [ord(character.lower()[0]) for character in characters], np.uint32
    )
    return categories == "L", scripts * is_word_char, lower_case * is_word_char


def _extract_word_features(texts: pa.Array) -> _WordFeatures:
    is_letter, script_table, lower_case = _build_character_tables()
    joined = "".join(f" {text}" for text in texts.to_pylist()) + " "
    code_points = np.minimum(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), _CODE_POINT_LIMIT - 1
    ).astype(np.intp)
    text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1) + 1

    scripts = script_table.take(code_points)
    boundaries = np.flatnonzero(scripts[1:] != scripts[:-1]) + 1
    word_runs = np.flatnonzero(
        np.diff(sizes_to_offsets(is_letter.take(code_points))[boundaries])
    )
    starts = boundaries[word_runs]
    lengths = np.diff(boundaries)[word_runs]

    # Each n-gram ends at a letter or just past the end of a word, and never extends before the start of the word.
    letters = lower_case.take(code_points)
    ngram_ends = concat_ranges(starts, lengths + 1)
    follows_letter = letters[:-1] != 0
    prefix_hashes = np.zeros_like(letters)
    buckets = np.empty((_MAX_NGRAM_LENGTH, len(ngram_ends)), np.intp)
    for row in buckets:
        hashes = (letters + prefix_hashes) * np.uint32(0x9E3779B1)
        row[:] = (hashes >> (32 - BUCKET_BITS)).take(ngram_ends)
        prefix_hashes[1:] = (
            hashes[:-1] ^ (hashes[:-1] >> 15)
        ) * follows_letter + np.uint32(_CODE_POINT_LIMIT)

    offsets = np.searchsorted(starts, text_starts)
    relative_starts = starts - np.repeat(text_starts[:-1], np.diff(offsets))
    return _WordFeatures(
        RaggedArray(relative_starts.astype(np.int32), offsets),
        lengths.astype(np.int32),
        scripts[starts],
        buckets,
    )


def _score_words(words: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Return a language-by-word matrix of log likelihoods, averaged over n-gram lengths and masked by script."""
    is_candidate = model.uses_script[:, words.scripts]
    scores = np.where(
        is_candidate.any(axis=0) & ~is_candidate, _EXCLUDED_SCORE, 0
    ).astype(np.float32)
    offsets = sizes_to_offsets(words.lengths + 1)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        letter_scores = (
            model.log_probabilities[language].take(words.buckets).mean(axis=0)
        )
        np.copyto(
            scores[language],
            RaggedArray(letter_scores, offsets).sums(),
            where=is_candidate[language],
        )
    return scores


def _label(texts: pa.Array, model: LanguageModel, penalty: float) -> Columns:
    if not model.languages:
        return {
            "lang_pred": [UNDETERMINED] * len(texts),
            "score": np.zeros(len(texts)),
            "spans": [[]] * len(texts),
        }
    scored_slices = (
        (
            words.starts.sizes,
            words.starts.values,
            words.lengths,
            _score_words(words, model),
        )
        for words in map(_extract_word_features, slice_texts(texts))
    )
    word_counts, starts, lengths, scores = (
        np.concatenate(arrays, axis=-1) for arrays in zip(*scored_slices)
    )
    labels = RaggedArray(
        viterbi(scores, sizes_to_offsets(word_counts), penalty),
        sizes_to_offsets(word_counts),
    )
    lang_names = pa.array([*model.languages, UNDETERMINED])

    cells = labels.row_numbers * len(scores) + labels.values
    letter_counts = np.bincount(cells, lengths, len(texts) * len(scores)).reshape(
        len(texts), -1
    )
    primary_lang = letter_counts.argmax(axis=1)
    is_primary = labels.values == np.repeat(primary_lang, word_counts)
    log_likelihoods = np.stack(
        [labels.with_values((row * is_primary).astype(float)).sums() for row in scores],
        axis=1,
    )
    likelihood_ratios = np.exp(
        log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
    )
    confidence = likelihood_ratios[
        np.arange(len(texts)), primary_lang
    ] / likelihood_ratios.sum(axis=1)

    boundaries = np.union1d(np.flatnonzero(np.diff(labels.values)) + 1, labels.offsets)
    first, last = boundaries[:-1], boundaries[1:] - 1
    span_fields = [
        starts[first].astype(int),
        (starts + lengths)[last].astype(int),
        lang_names.take(labels.values[first]),
    ]
    spans = pa.StructArray.from_arrays(span_fields, ["start", "end", "lang"])
    return {
        "lang_pred": lang_names.take(
            np.where(word_counts > 0, primary_lang, len(scores))
        ),
        "score": confidence
        * letter_counts.max(axis=1)
        / np.maximum(letter_counts.sum(axis=1), 1),
        "spans": pa.ListArray.from_arrays(
            pa.array(np.searchsorted(boundaries, labels.offsets), pa.int32()), spans
        ),
    }
