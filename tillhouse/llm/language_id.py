"""Language identification using per-language unigram models over a fixed, shared vocabulary.

The forward algorithm computes a text's likelihood under a language by summing over all subword
segmentations. Subword probabilities are fitted by expectation-maximisation over the same sums.
See Kudo, "Subword Regularization" (ACL 2018), for the unigram model.

A uniform background model represents anything not seen in training. It acts as an extra class at
the document level, so unknown languages and gibberish score low. It is also mixed into each
language at the word level, so a few names or quotations can't outweigh the surrounding prose.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import with_struct_fields, workspace
from tillhouse.llm.lattice import SegmentationLattice, Vocabulary
from tillhouse.llm.words import (
    Words,
    to_binary_array,
    get_bytes_and_offsets,
    slice_by_bytes,
    split_words,
    sanitize_text,
)
from tillhouse.operators.ranking import top_n_per_key

UNDETERMINED = "und"
# The model is serialized with each task. This caps its size at 100 MB for 50,000 subword pieces.
MAX_LANGUAGES = 500

# ASCII punctuation and symbols carry little language signal and are mapped to spaces. Numbers and
# codes such as hashes carry none and are skipped.
_WORD_BYTES = np.array(
    [b if b > 127 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8
)
_ALPHANUMERIC_CODE_PATTERN = "^[a-z]*[0-9][a-z0-9]*$"
_PSEUDO_COUNT = 0.01
# Some scripts have no spaces, so the foreign-word penalty applies once per this many bytes.
_BORROWED_BYTES = 12
# A lattice uses over 100 times the memory of its input words.
_LATTICE_BYTES = 64 << 10
_WORD_COUNTS_SCHEMA = "lang string, word string, count long"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log priors (document fractions) and subword log probabilities.

    ``foreign_texts`` is the expected fraction of texts in an unknown language, and
    ``foreign_words`` is the expected fraction of foreign words in the remaining texts.
    """

    vocabulary: Vocabulary
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    foreign_texts: float = 0.01
    foreign_words: float = 0.1

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely known language of each text and its posterior probability."""
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            log_priors = np.append(
                self.log_priors, np.log(self.foreign_texts / (1 - self.foreign_texts))
            )
            log_joint = (self.log_likelihoods(texts) + log_priors)[has_letter]
            known_log_joint = log_joint[:, :-1]
            lang_indices[has_letter] = known_log_joint.argmax(axis=1)
            scores[has_letter] = np.exp(
                known_log_joint.max(axis=1) - np.logaddexp.reduce(log_joint, axis=1)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays(
            [labels, pa.array(scores)], ["lang_pred", "score"]
        )

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language.

        An extra last column holds the background model. Subword pieces never span two words.
        """
        words = _words(texts)
        uniform_log_probs = _uniform_log_probs(self.vocabulary)
        penalty_weights = np.maximum(
            pc.binary_length(words.distinct).to_numpy() / _BORROWED_BYTES, 1
        )
        word_log_probs = np.empty((len(self.languages) + 1, len(words.distinct)))
        for chunk in slice_by_bytes(words.distinct, _LATTICE_BYTES):
            lattice = SegmentationLattice(words.distinct[chunk], self.vocabulary)
            word_log_probs[-1, chunk] = background = lattice.log_likelihoods(
                uniform_log_probs
            )
            foreign = background + penalty_weights[chunk] * np.log(self.foreign_words)
            for lang_index, piece_log_probs in enumerate(self.log_probabilities):
                native = lattice.log_likelihoods(piece_log_probs) + np.log1p(
                    -self.foreign_words
                )
                word_log_probs[lang_index, chunk] = np.logaddexp(native, foreign)
        text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
        return np.stack(
            [
                np.bincount(text_indices, x[words.codes], len(texts))
                for x in word_log_probs
            ],
            axis=1,
        )


def fit_language_model(
    labelled_docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    max_texts: int = 1_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling up to ``max_texts`` full texts per language.

    The sample is the distinct texts with the smallest hashes, so it is independent of ids, row
    order and duplicates. Rows with a null language, or a text that is null or has no letters, are
    skipped. If no rows remain, the model has no languages. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    texts = labelled_docs.select(
        F.col("lang").cast("string"), sanitize_text().alias("text")
    )
    texts = texts.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    texts = texts.withColumn("draw", F.xxhash64("text"))
    with workspace(labelled_docs.sparkSession) as scratch:
        hashes = scratch.store(texts.select("lang", "draw").distinct())
        counts = scratch.store(hashes.groupBy("lang").count())
        counts_by_lang = dict(sorted(counts.take(MAX_LANGUAGES + 1)))
        if len(counts_by_lang) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        log_priors = np.log(
            [count / sum(counts_by_lang.values()) for count in counts_by_lang.values()]
        )
        initial_log_probs = np.tile(
            _uniform_log_probs(vocabulary), (len(counts_by_lang), 1)
        )
        model = LanguageModel(
            vocabulary, list(counts_by_lang), log_priors, initial_log_probs
        )

        # Prefilter before ranking: hashes are uniform, so the smallest fall in a narrow range.
        is_candidate = F.expr(
            f"(draw / pow(2, 64) + 0.5) * count <= {2 * max_texts + 30}"
        )
        candidates = hashes.join(F.broadcast(counts), "lang").filter(is_candidate)
        sampled_hashes = top_n_per_key(candidates, ["lang"], ["draw"], max_texts)
        hash_cutoffs = F.broadcast(
            sampled_hashes.groupBy("lang").agg(F.max("draw").alias("last_draw"))
        )
        sample = texts.join(hash_cutoffs, "lang").filter("draw <= last_draw")
        word_counts = (
            sample.select("lang", "text")
            .distinct()
            .mapInArrow(_count_words, _WORD_COUNTS_SCHEMA)
        )
        word_counts = word_counts.groupBy("lang", "word").agg(
            F.sum("count").alias("count")
        )
        word_counts = scratch.store(word_counts.sortWithinPartitions("lang"))
        for _ in range(iterations if counts_by_lang else 0):
            model = _run_em_step(model, word_counts)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability, ``score``, based only on each row's full ``text``.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no
    languages. Any other text gets a known language, with a score near 0 if it matches none well.
    Ties go to the language that sorts first. Rows are scored independently: duplicates are kept,
    empty input gives empty output, and there is no shuffle. Other columns pass through, and
    existing ``lang_pred`` and ``score`` columns are overwritten.
    """

    @F.arrow_udf("lang_pred string, score double")
    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [model.predict(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return with_struct_fields(docs, predict_language(sanitize_text()))


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Return the documents, unchanged, whose identified language scores at least ``min_score``."""
    predictions = identify_languages(
        docs.select("text", F.struct("*").alias("row")), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _uniform_log_probs(vocabulary: Vocabulary) -> np.ndarray:
    return np.full(vocabulary.size, -np.log(vocabulary.size), np.float32)


def _words(texts: pa.Array) -> Words:
    data, offsets = get_bytes_and_offsets(pc.utf8_lower(texts))
    words = split_words(to_binary_array(_WORD_BYTES[data], offsets).view(pa.string()))
    return words.without(
        pc.match_substring_regex(words.distinct, _ALPHANUMERIC_CODE_PATTERN)
    )


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for language in batch["lang"].unique():
            yield language.as_py(), batch.filter(pc.equal(batch["lang"], language))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for language, batch in _split_by_language(batches):
        for chunk in slice_by_bytes(batch["text"]):
            words = _words(batch["text"][chunk])
            counts = {"word": words.distinct, "count": np.bincount(words.codes)}
            yield pa.record_batch(
                {"lang": pa.repeat(language, len(words.distinct)), **counts}
            )


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> LanguageModel:
    """Run one EM iteration, collecting only one count per language and piece to the driver."""

    def compute_expected_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for language, batch in _split_by_language(batches):
            lang_index = model.languages.index(language)
            weights = batch["count"].to_numpy()
            lattice = SegmentationLattice(batch["word"], model.vocabulary)
            piece_counts = lattice.expected_counts(
                model.log_probabilities[lang_index], weights
            )
            piece_ids = np.flatnonzero(piece_counts)
            yield pa.record_batch(
                {
                    "cell": lang_index * len(piece_counts) + piece_ids,
                    "uses": piece_counts[piece_ids],
                }
            )

    expected_counts = (
        word_counts.mapInArrow(compute_expected_counts, "cell long, uses double")
        .groupBy("cell")
        .sum("uses")
    )
    flat_indices, totals = (
        column.to_numpy() for column in expected_counts.toArrow().columns
    )
    counts = np.full(model.log_probabilities.shape, _PSEUDO_COUNT)
    counts.flat[flat_indices] += totals
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    return replace(model, log_probabilities=np.log(probabilities).astype(np.float32))
