"""Language identification with span-level labels for mixed-language texts.

A word's script determines its candidate languages, which are scored by a naive Bayes model over
character n-grams. Viterbi decoding then finds the best language sequence for the words of a text,
with a penalty for each language switch.
"""

from bisect import bisect_right
from collections.abc import Iterator
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from oddbeat.llm.columns import quoted_col, sanitize_utf8
from oddbeat.llm.tasks import CachedBroadcast, with_text_results
from oddbeat.llm.texts import (
    CHUNK_BYTES,
    counts_to_bounds,
    map_characters,
    chunks,
    to_code_points,
    combine_hashes,
    distinct,
    to_list_array,
    lower_case,
    bounds_to_group_ids,
    concat_ranges,
    find_runs,
    span_hashes,
    to_struct_array,
    sum_by_group,
)
from oddbeat.llm.viterbi import decode_spans
from oddbeat.sources.small import collect_bounded

UNDETERMINED = "und"

# Maps the first code point of each range of Unicode blocks to the script of its letters.
_SCRIPT_RANGES = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0700: "other",
    0x0750: "Arabic",
    0x0780: "other",
    0x0900: "Devanagari",
    0x0980: "Bengali",
    0x0A00: "Gurmukhi",
    0x0A80: "Gujarati",
    0x0B00: "Oriya",
    0x0B80: "Tamil",
    0x0C00: "Telugu",
    0x0C80: "Kannada",
    0x0D00: "Malayalam",
    0x0D80: "Sinhala",
    0x0E00: "Thai",
    0x0E80: "Lao",
    0x0F00: "Tibetan",
    0x1000: "Myanmar",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "Ethiopic",
    0x13A0: "other",
    0x1780: "Khmer",
    0x1800: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "other",
    0x3400: "Han",
    0xA000: "other",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB13: "other",
    0xFB50: "Arabic",
    0xFF00: "other",
    0x20000: "Han",
}
_RANGE_STARTS = list(_SCRIPT_RANGES)
_RANGE_SCRIPTS = list(_SCRIPT_RANGES.values())
_SCRIPTS = ["no letter", *dict.fromkeys(_RANGE_SCRIPTS)]
# A language is a candidate for a script if more than this fraction of its words use that script.
_MIN_SCRIPT_FRACTION = 0.01

_NUM_SLOTS = 2**17
_NUM_SHARDS = 16
_MAX_LANGUAGES = 200
# Scores are fixed-point integers with this many units per nat.
_UNITS = 16
# Maximum per-word penalty for a candidate language, and the fixed penalty for a non-candidate.
_WORST_NATS, _RULED_OUT_NATS = 10, 20

_RESULT_SCHEMA = (
    "language STRING, language_share DOUBLE, "
    "language_spans ARRAY<STRUCT<language: STRING, start: BIGINT, end: BIGINT>>"
)


class _Words(NamedTuple):
    """The words in a chunk of texts, where a word is a run of letters in a single script."""

    lowered: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    scripts: np.ndarray
    hashes: np.ndarray

    @classmethod
    def of(cls, chunk: pa.Array) -> Self:
        texts = to_code_points(chunk)
        scripts, lowered = map_characters(texts.units, _get_script_id, lower_case)
        starts, ends, bounds = find_runs(texts, scripts)
        hashes = span_hashes(lowered, starts, ends)
        return cls(lowered, texts.bounds, starts, ends, bounds, scripts[starts], hashes)

    def features(self, indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return three hashed feature slots per letter of the selected words, and the word bounds.

        The features are the unigram, the bigram ending at the letter and the trigram centred on
        it. The whole-word hash replaces the unigram of each word's first letter.
        """
        starts = self.starts[indices]
        lengths = self.ends[indices] - self.starts[indices]
        letters = self.lowered[concat_ranges(starts, lengths)]
        bounds = counts_to_bounds(lengths)
        prev_letters = np.roll(letters, 1)
        next_letters = np.roll(letters, -1)
        prev_letters[bounds[:-1]] = next_letters[bounds[1:] - 1] = 0
        unigrams = combine_hashes(letters, 0)
        bigrams = combine_hashes(unigrams, prev_letters)
        unigrams[bounds[:-1]] = self.hashes[indices]
        ngrams = np.stack([unigrams, bigrams, combine_hashes(bigrams, next_letters)])
        return (ngrams & _NUM_SLOTS - 1).view(np.int64), bounds


class LanguageModel:
    """Naive Bayes language classifier.

    ``languages`` is ordered by descending frequency. ``counts`` has one row per language, holding
    its feature counts followed by its script counts.
    """

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        feature_counts = counts[:, :_NUM_SLOTS]
        script_counts = counts[:, _NUM_SLOTS:]
        self._writes = script_counts.T > _MIN_SCRIPT_FRACTION * script_counts.sum(
            axis=1
        )
        self._weights = np.empty(feature_counts.shape, np.int16)
        for weights, row in zip(self._weights, feature_counts, strict=True):
            # All languages share the smoothing floor, so unseen features favour none of them.
            weights[:] = np.rint(
                _UNITS * np.log(row / max(row.sum(), 1) + 0.01 / _NUM_SLOTS)
            )

    def identify(
        self, docs: DataFrame, *, switch_nats: int = 25, text_col: str = "text"
    ) -> DataFrame:
        """Add language columns computed from each document's full text alone, without a shuffle.

        ``language_spans`` lists the single-language spans as code point offsets, end exclusive.
        Each language switch incurs a log-likelihood penalty of ``switch_nats``. ``language`` is the
        language with the most letters, with ties going to the more common language, and
        ``language_share`` is its fraction of all letters. Letters in a script that no known
        language uses are not attributed to any language.

        Null texts and texts without letters are labelled ``und`` with share 0, as is every text if
        the model has no languages. All rows, including duplicates, and other columns are preserved;
        existing columns with an output name are overwritten. Empty input returns an empty result.
        """
        model = CachedBroadcast(docs.sparkSession, self)
        penalty = switch_nats * _UNITS

        def label_chunk(chunk: pa.Array) -> dict:
            return model.value._labelled(chunk, penalty)

        # The score matrix has one column per language, so use smaller chunks for more languages.
        chunk_bytes = CHUNK_BYTES * 16 // max(len(self.languages), 16)
        return with_text_results(
            docs, text_col, _RESULT_SCHEMA, label_chunk, chunk_bytes
        )

    def _labelled(self, chunk: pa.Array, penalty: int) -> dict:
        words = _Words.of(chunk)
        names = pa.array([*self.languages, UNDETERMINED])
        first_words, labels = decode_spans(
            self._word_scores(words), words.bounds, penalty
        )
        span_bounds = np.searchsorted(first_words, words.bounds)
        word_bounds = np.append(first_words, len(words.ends))
        text_ids = bounds_to_group_ids(span_bounds)

        lengths = words.ends - words.starts
        known_script_lengths = lengths * self._writes.any(axis=1)[words.scripts]
        letter_counts = np.zeros((len(chunk), len(names)), np.int64)
        np.add.at(
            letter_counts,
            (text_ids, labels),
            sum_by_group(known_script_lengths, word_bounds),
        )
        totals = sum_by_group(lengths, words.bounds)
        spans = to_struct_array(
            language=names.take(labels),
            start=words.starts[first_words] - words.text_starts[text_ids],
            end=words.ends[word_bounds[1:] - 1] - words.text_starts[text_ids],
        )
        return {
            "language": names.take(
                np.where(totals > 0, letter_counts.argmax(axis=1), len(names) - 1)
            ),
            "language_share": letter_counts.max(axis=1) / np.maximum(totals, 1),
            "language_spans": to_list_array(span_bounds, spans),
        }

    def _word_scores(self, words: _Words) -> np.ndarray:
        """Return each word's log-likelihood per language, relative to its best-scoring language.

        Duplicate words are scored only once.
        """
        unique_indices, inverse = distinct(words.hashes)
        scores = np.zeros((len(unique_indices), max(len(self.languages), 1)), np.int32)
        for script in np.flatnonzero(self._writes.any(axis=1)):
            rows = np.flatnonzero(words.scripts[unique_indices] == script)
            slots, bounds = words.features(unique_indices[rows])
            candidates = np.flatnonzero(self._writes[script])
            letter_scores = (
                self._weights[i].take(slots).sum(0, np.int64) for i in candidates
            )
            totals = np.array(
                [sum_by_group(weights, bounds) for weights in letter_scores]
            )
            relative_scores = (totals - totals.max(axis=0)) // len(slots)
            scores[rows] = -_RULED_OUT_NATS * _UNITS
            scores[np.ix_(rows, candidates)] = np.maximum(
                relative_scores, -_WORST_NATS * _UNITS
            ).T
        return scores.take(inverse, axis=0)


def fit_languages(
    docs: DataFrame,
    *,
    max_rows_per_language: int = 4000,
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit a model on a hash-based sample of distinct full texts for each language.

    The sample limit, ``max_rows_per_language``, is rounded up to a multiple of 16. Rows with a null
    text or language are ignored, as are other columns. Raises :class:`SizeLimitError` for more than
    200 languages, which limits the broadcast model to 50 MB.
    """
    labelled = docs.select(
        quoted_col(lang_col).alias("lang"), sanitize_utf8(text_col).alias("text")
    )
    sizes_df = labelled.filter("lang IS NOT NULL").groupBy("lang").count()
    sizes_table = collect_bounded(sizes_df, _MAX_LANGUAGES, "languages")
    candidates = (
        labelled.dropna()
        .join(
            broadcast(docs.sparkSession.createDataFrame(sizes_table, sizes_df.schema)),
            "lang",
        )
        .withColumn("draw", shiftrightunsigned(xxhash64("text"), 11))
        .filter(col("draw") / 2**53 * col("count") < max_rows_per_language)
        .withColumn("shard", col("draw") % _NUM_SHARDS)
        .dropDuplicates(["lang", "draw"])
    )
    row_num = row_number().over(Window.partitionBy("lang", "shard").orderBy("draw"))
    ranked = candidates.select("lang", "shard", "text", row_num.alias("place"))
    sample = ranked.filter(col("place") <= ceil(max_rows_per_language / _NUM_SHARDS))

    schema = "lang STRING, counts BINARY"
    shard_counts = sample.groupBy("lang", "shard").applyInArrow(_count_features, schema)
    counts = dict(
        shard_counts.groupBy("lang").applyInArrow(_merge_shard_counts, schema).collect()
    )
    sorted_langs = sizes_table.sort_by(
        [("count", "descending"), ("lang", "ascending")]
    )["lang"].to_pylist()
    languages = [lang for lang in sorted_langs if lang in counts]
    flat_counts = np.frombuffer(
        b"".join(counts[lang] for lang in languages), np.float32
    )
    return LanguageModel(languages, flat_counts.reshape(-1, _NUM_SLOTS + len(_SCRIPTS)))


def _count_features(
    key: tuple, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_SLOTS + len(_SCRIPTS))
    for batch in batches:
        for words in map(_Words.of, chunks(batch["text"])):
            slots, _ = words.features(np.arange(len(words.starts)))
            counts[:_NUM_SLOTS] += np.bincount(slots.ravel(), minlength=_NUM_SLOTS)
            counts[_NUM_SLOTS:] += np.bincount(words.scripts, minlength=len(_SCRIPTS))
    yield _build_counts_batch(key[0], counts)


def _merge_shard_counts(shards: pa.Table) -> pa.Table:
    counts = [
        np.frombuffer(packed, np.float32) for packed in shards["counts"].to_pylist()
    ]
    return pa.table(
        _build_counts_batch(shards["lang"][0], np.sum(counts, axis=0, dtype=float))
    )


def _build_counts_batch(language: pa.Scalar, counts: np.ndarray) -> pa.RecordBatch:
    packed = counts.astype(np.float32).tobytes()
    return pa.record_batch({"lang": [language.as_py()], "counts": [packed]})


def _get_script_id(character: str) -> np.uint8:
    script = _RANGE_SCRIPTS[bisect_right(_RANGE_STARTS, ord(character)) - 1]
    return np.uint8(_SCRIPTS.index(script) if character.isalpha() else 0)
