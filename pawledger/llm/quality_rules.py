"""Quality rules based on text statistics and a likelihood ratio between trusted text and the raw corpus.

Both corpora are modelled as multinomials over hashed n-grams, following Xie et al., "Data Selection for Language
Models via Importance Resampling" (2023). The n-grams are word unigrams, word bigrams and runs of ASCII
punctuation, which detect noise even around rare words. A document's score is the mean log ratio of its n-grams.

Only built-in Spark expressions are used. Fitting shuffles one row per bucket per task. Scoring needs no shuffle.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from pawledger.functions.core import with_pushdown_barrier, explode_structs, make_struct
from pawledger.llm.frames import pack_columns, clean_text, unpack_columns, split_words

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Log ratios are stored as fixed-point integers at this scale, so sums do not depend on the order of their terms.
UNITS_PER_NAT = 10_000

_WINDOW_WORDS = 5


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log(trusted probability / raw probability) of each n-gram bucket, scaled by ``UNITS_PER_NAT``."""

    weights: tuple[int, ...]


def fit_likelihood_ratio(
    trusted_df: DataFrame,
    corpus_df: DataFrame,
    bucket_bits: int = 14,
    smoothing: float = 1.0,
) -> LikelihoodRatioModel:
    """Fit the model on all n-grams in both DataFrames' ``text``. Only ``2**bucket_bits`` buckets are collected.

    ``smoothing`` is added to each raw count. The trusted counts get the same total mass, distributed like the raw
    corpus, so a bucket's ratio deviates from 1 only when the data supports it. With no trusted text, all ratios are 1.
    Null and empty texts contribute nothing, and duplicate rows all count.
    """

    def tokenize_corpus(df: DataFrame, is_trusted: bool) -> DataFrame:
        texts_df = df.select(
            lit(is_trusted).alias("is_trusted"), clean_text().alias("text")
        )
        return texts_df.withColumns(_tokenize(col("text")))

    num_buckets = 2**bucket_bits
    zipped_tokens = inline(arrays_zip("words", _drop_first("words", 1), "marks")).alias(
        "word", "follower", "mark"
    )
    hashes = {
        "word": F.hash("word"),
        "follower": _combine_hashes(F.hash("word"), F.hash("follower"), 1),
        "mark": F.hash("mark"),
    }
    ngram_buckets = [
        when(isnotnull(token_col), ngram_hash.bitwiseAND(num_buckets - 1))
        for token_col, ngram_hash in hashes.items()
    ]
    counts_df = (
        tokenize_corpus(trusted_df, True)
        .union(tokenize_corpus(corpus_df, False))
        .select("is_trusted", zipped_tokens)
        .select("is_trusted", explode(array(*ngram_buckets)).alias("bucket"))
        .dropna()
        .groupBy("bucket")
        .agg(count_if("is_trusted"), count_if(~col("is_trusted")))
    )
    trusted_counts = [0] * num_buckets
    raw_counts = [0] * num_buckets
    for bucket, trusted_count, raw_count in counts_df.collect():
        trusted_counts[bucket], raw_counts[bucket] = trusted_count, raw_count

    prior = smoothing * num_buckets
    trusted_total = sum(trusted_counts) + prior
    raw_total = sum(raw_counts) + prior

    def compute_weight(trusted_count: int, raw_count: int) -> int:
        raw_prob = (raw_count + smoothing) / raw_total
        trusted_prob = (trusted_count + prior * raw_prob) / trusted_total
        return round(UNITS_PER_NAT * math.log(trusted_prob / raw_prob))

    return LikelihoodRatioModel(tuple(map(compute_weight, trusted_counts, raw_counts)))


def apply_quality_rules(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    min_log_ratio: float = -0.3,
    min_words: int = 10,
    max_repeat_percent: int = 20,
) -> DataFrame:
    """Add text statistics and quality flags to every row.

    - ``n_words`` and ``word_chars``: the number of words and of code points in them;
    - ``n_symbols``: the number of characters matching ``SYMBOL_PATTERN``;
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``: the number of words inside any five-word window that occurs more than once;
    - ``base_failed``: the text has too few words, or too high a proportion of repeated words;
    - ``kept``: not ``base_failed``, and ``log_ratio`` (in nats per n-gram) is at least ``min_log_ratio``, inclusive.

    Null texts are treated as empty: all statistics are 0 and the row fails. Each row is evaluated independently on its
    full text in O(n log n) time, so ids may be null or duplicated, identical texts get the same result, and empty
    input gives empty output. Other columns pass through unless they share a name with an output column.
    """
    text = col("text")
    words = col("words")
    n_words = size("words").cast("bigint")
    # Find repeats by hashing one, two and then five words, and verify them against the window text. Each array is
    # referenced at least twice, which stops the optimizer from inlining its expression into a lambda that indexes it.
    projections = [
        {
            **_tokenize(text),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
        },
        {"ones": _hash_tokens("words")},
        {"second_ones": _drop_first("ones", 1), "fifth_ones": _drop_first("ones", 4)},
        {"twos": _combine_hash_arrays(col("ones"), "second_ones", 1)},
        {
            "third_twos": _drop_first("twos", 2),
            "grams": concat("ones", "twos", _hash_tokens("marks")),
        },
        {
            "fives": _combine_hash_arrays(
                _combine_hash_arrays(col("twos"), "third_twos", 2), "fifth_ones", 4
            )
        },
        {
            "by_hash": _sort_windows_by_hash(col("fives")),
            "log_ratio": _mean_log_ratio(col("grams"), model),
        },
        {"by_text": _sort_windows_by_text(col("by_hash"), words)},
        {
            "starts": sort_array(
                _filter_adjacent_duplicates(
                    col("by_text"), lambda window: window["text"]
                )["start"]
            )
        },
    ]
    # Without a generator, Spark would evaluate local relations before constant-folding the weights.
    stats_df = pack_columns(docs, text=with_pushdown_barrier(clean_text()))
    for projection in projections:
        stats_df = stats_df.withColumns(projection)

    statistics = {
        "n_words": n_words,
        "word_chars": length(concat_ws("", words)).cast("bigint"),
        "n_symbols": regexp_count(concat_ws("", "marks"), lit(SYMBOL_PATTERN)).cast(
            "bigint"
        ),
        "n_dup_lines": (size("lines") - size(array_distinct("lines"))).cast("bigint"),
        "n_repeat_words": _count_covered_words(col("starts")),
    }
    # The generator blocks predicate pushdown, so a filter on the results cannot duplicate these expressions.
    stats_df = stats_df.select(
        "*", explode_structs([make_struct(**statistics, score="log_ratio")])
    )
    too_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    base_failed = (col("n_words") < min_words) | too_repetitive
    flag_cols = [
        base_failed.alias("base_failed"),
        (~base_failed & (col("score") >= min_log_ratio)).alias("kept"),
    ]
    return unpack_columns(
        stats_df, *statistics, *flag_cols, col("score").alias("log_ratio")
    )


def _tokenize(text: Column) -> dict[str, Column]:
    return {
        "words": split_words(text),
        "marks": regexp_extract_all(text, lit(r"\p{Punct}+"), 0),
    }


def _hash_tokens(tokens_col: str) -> Column:
    return transform(tokens_col, lambda token: F.hash(token))


def _drop_first(array_col: str, count: int) -> Column:
    return F.slice(array_col, count + 1, size(array_col))


def _combine_hashes(prefix: Column, suffix: Column, prefix_length: int) -> Column:
    """Hash an n-gram by combining the hash of its first ``prefix_length`` words with the hash of the rest."""
    return prefix.bitwiseXOR(shiftleft(suffix, prefix_length))


def _combine_hash_arrays(
    prefixes: Column, suffixes_col: str, prefix_length: int
) -> Column:
    return F.slice(
        zip_with(
            prefixes,
            suffixes_col,
            lambda prefix, suffix: _combine_hashes(prefix, suffix, prefix_length),
        ),
        1,
        size(suffixes_col),
    )


def _mean_log_ratio(ngram_hashes: Column, model: LikelihoodRatioModel) -> Column:
    # A single string literal takes one JVM call, and the optimizer folds it into a constant array.
    weights = split(lit(",".join(map(str, model.weights))), ",").cast("array<bigint>")
    total = _array_sum(
        ngram_hashes,
        lambda ngram_hash: weights[ngram_hash.bitwiseAND(len(model.weights) - 1)],
    )
    return total / greatest(size(ngram_hashes), lit(1)) / UNITS_PER_NAT


def _array_sum(
    values: Column, map_fn: Callable[[Column], Column] = lambda x: x
) -> Column:
    return aggregate(values, lit(0).cast("bigint"), lambda acc, x: acc + map_fn(x))


def _sort_windows_by_hash(hashes: Column) -> Column:
    """Return sorted window keys (hash in the high 32 bits, start in the low 32), or null if all hashes are distinct."""

    def pack_key(window_hash: Column, start: Column) -> Column:
        # Spark sorts non-nullable numbers much faster.
        return coalesce(shiftleft(window_hash.cast("bigint"), 32) + start, lit(0))

    return when(
        size(array_distinct(hashes)) < size(hashes),
        sort_array(transform(hashes, pack_key)),
    )


def _sort_windows_by_text(sorted_keys: Column, words: Column) -> Column:
    """Return sorted (``text``, ``start``) structs for the windows with a duplicate hash."""

    def build_window(start: Column) -> Column:
        return make_struct(
            text=concat_ws(
                " ", *(words[start + offset] for offset in range(_WINDOW_WORDS))
            ),
            start=start,
        )

    starts = transform(
        _filter_adjacent_duplicates(sorted_keys, lambda key: shiftright(key, 32)),
        lambda key: key.bitwiseAND(2**32 - 1),
    )
    return sort_array(transform(starts, build_window))


def _filter_adjacent_duplicates(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Keep the elements of a sorted array that share a key with an adjacent element."""

    def is_duplicate(element: Column, index: Column) -> Column:
        return (key(element) == key(get(sorted_array, index - 1))) | (
            key(element) == key(get(sorted_array, index + 1))
        )

    return F.filter(sorted_array, is_duplicate)


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at ascending ``starts``. Each window counts only up to the next start."""
    word_counts = transform(
        starts,
        lambda start, index: least(get(starts, index + 1) - start, lit(_WINDOW_WORDS)),
    )
    return coalesce(_array_sum(word_counts), lit(0))
