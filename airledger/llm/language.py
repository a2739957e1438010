"""Language identification with a linear-chain conditional random field (Lafferty et al., 2001) over words.

Each word is labelled individually, so code-switching is detected. A document's language is the label with the
highest marginal probability summed over its words.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from airledger.llm.arrays import (
    counts_to_offsets,
    run_start_mask,
    offsets_to_segment_ids,
    find_runs,
    mix_hash64,
    segment_sums,
)
from airledger.llm.chain import Beliefs, forward_backward, scores_to_potentials
from airledger.llm.frames import with_struct_fields
from airledger.llm.texts import (
    Kernel,
    all_characters,
    code_points,
    list_array,
    lower_case_table,
    map_texts,
    struct_array,
    split_words,
)

UNDETERMINED = "und"
LONGEST_GRAM, LONGEST_AFFIX = 3, 4

# Matches up to 200 characters, starting and ending on word boundaries if the script separates words with spaces.
_PASSAGE_PATTERN = r"(?s)\S.{0,159}\S{0,40}"
_PASSAGES_PER_CHAIN = 4
_PASSAGES_PER_STEP = 256
_MIN_STEPS = 40
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<lang: string, first_word: long, last_word: long>>"


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and training hyperparameters.

    Training uses at most ``max_passages`` passages of up to 200 characters each. They are sampled from about
    ``documents_per_language`` full documents for each of the ``max_languages`` most frequent languages.
    """

    documents_per_language: int = 1_000
    max_passages: int = 8_000
    max_languages: int = 256
    lexicon_words: int = 500
    hashed_features: int = 1 << 17
    epochs: int = 2
    learning_rate: float = 0.3
    l2: float = 0.01


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of each language's most frequent words, each word's dominant language, and all letters seen."""

    keys: np.ndarray
    languages: np.ndarray
    alphabet: np.ndarray


@dataclass(frozen=True)
class WordFeatures:
    """Features of the words that contain letters in a batch of texts.

    Features are stored per vocabulary entry, and ``codes`` maps each word to its entry.
    """

    codes: np.ndarray
    texts: np.ndarray
    places: np.ndarray
    keys: np.ndarray
    feature_entries: np.ndarray
    features: np.ndarray
    letters: np.ndarray
    letter_offsets: np.ndarray

    def use_any(self, alphabet: np.ndarray) -> np.ndarray:
        """Return a mask of the words that contain at least one letter from ``alphabet``."""
        return (segment_sums(np.isin(self.letters, alphabet), self.letter_offsets) > 0)[
            self.codes
        ]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray

    def beliefs(self, words: WordFeatures, is_chain_start: np.ndarray) -> Beliefs:
        scores = [
            np.bincount(words.feature_entries, row[words.features], len(words.keys))
            for row in self.weights
        ]
        return forward_backward(
            scores_to_potentials(np.array(scores).T).take(words.codes, axis=0),
            self.transitions,
            is_chain_start,
        )


class WordFeatureExtractor:
    """Extracts hashed affix, n-gram and lexicon features from the lowercased letters of each word."""

    def __init__(self, hashed_features: int):
        self._buckets = np.uint64(hashed_features)
        self._is_letter = np.strings.isalpha(all_characters())
        self._lower = lower_case_table()

    def read(self, texts: pa.Array, lexicon: Lexicon | None = None) -> WordFeatures:
        words = split_words(texts)
        characters, offsets = code_points(words.vocabulary)
        is_letter = self._is_letter[characters]
        letters = self._lower[characters[is_letter]].astype(np.uint64)
        letter_counts = segment_sums(is_letter, offsets)
        offsets = counts_to_offsets(letter_counts)
        entry_ids = offsets_to_segment_ids(offsets)
        remaining = offsets[1:][entry_ids] - np.arange(len(letters))
        keys = segment_sums(
            mix_hash64(mix_hash64(letters) + remaining.astype(np.uint64)), offsets
        )

        feature_chunks = []
        ngram_hashes = np.zeros(len(letters) + 1, np.uint64)
        for size in range(1, LONGEST_AFFIX + 1):
            ngram_hashes = mix_hash64(ngram_hashes[:-1] + letters[size - 1 :])
            if size <= LONGEST_GRAM:
                starts = np.flatnonzero(remaining >= size)
                feature_chunks.append((entry_ids[starts], ngram_hashes[starts]))
            affix_entries = np.flatnonzero(letter_counts >= size)
            feature_chunks.append(
                (affix_entries, ngram_hashes[offsets[affix_entries]] + np.uint64(1))
            )
            feature_chunks.append(
                (
                    affix_entries,
                    ngram_hashes[offsets[affix_entries + 1] - size] + np.uint64(2),
                )
            )
        if lexicon and len(lexicon.keys):
            lexicon_indices = np.searchsorted(lexicon.keys[:-1], keys)
            matched = np.flatnonzero(lexicon.keys[lexicon_indices] == keys)
            feature_chunks += [
                (matched, keys[matched]),
                (
                    matched,
                    lexicon.languages[lexicon_indices[matched]].astype(np.uint64),
                ),
            ]

        feature_entries, hashes = map(np.concatenate, zip(*feature_chunks))
        word_indices = np.flatnonzero(letter_counts[words.codes] > 0)
        text_indices = offsets_to_segment_ids(words.offsets)[word_indices]
        features = (hashes % self._buckets).view(np.int64)
        positions = word_indices - words.offsets[text_indices]
        return WordFeatures(
            words.codes[word_indices],
            text_indices,
            positions,
            keys,
            feature_entries,
            features,
            letters,
            offsets,
        )


def fit_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on a bounded sample of rows with non-null ``text`` and ``lang``, maximising the likelihood with AdaGrad.

    Each document has a single label, so passages from different documents are concatenated into mixed-language
    chains to learn the transition weights. The result is independent of row order and partitioning.
    """
    passages = _sample_passages(docs, config)
    languages = sorted({row.lang for row in passages})
    labels = np.array([languages.index(row.lang) for row in passages], np.int64)
    texts = pa.array([row.passage for row in passages], pa.string())
    num_languages = len(languages)
    extractor = WordFeatureExtractor(config.hashed_features)
    batch_slices = [
        slice(start, start + _PASSAGES_PER_STEP)
        for start in range(0, len(texts), _PASSAGES_PER_STEP)
    ]
    lexicon = _fit_lexicon(
        [(extractor.read(texts[s]), labels[s]) for s in batch_slices],
        num_languages,
        config.lexicon_words,
    )
    weights = np.zeros((num_languages, config.hashed_features), np.float32)
    transitions = np.zeros((num_languages, num_languages))
    model = LanguageModel(languages, lexicon, weights, transitions)

    batches = [(extractor.read(texts[s], lexicon), labels[s]) for s in batch_slices]
    squared_gradient_sums = [np.ones_like(weights), np.ones_like(transitions)]
    for words, passage_labels in batches * max(
        config.epochs, _MIN_STEPS // max(len(batches), 1)
    ):
        gradients = likelihood_gradients(model, words, passage_labels[words.texts])
        for params, gradient, accumulator in zip(
            (weights, transitions), gradients, squared_gradient_sums
        ):
            gradient = gradient - config.l2 * params
            accumulator += gradient**2
            params += config.learning_rate * gradient / np.sqrt(accumulator)
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` and the single-language word ``spans``, computed from the full ``text``.

    The score is the expected fraction of words in the predicted language; ties are broken alphabetically. Word
    positions are zero-based, and words without letters don't affect the prediction. A word made up entirely of
    letters unseen in training gets the span label "und" and lowers the score. Null texts and texts without letters
    are "und" with score 0, as is every text if the model had no training data. Returns one row per input row.
    """
    return with_struct_fields(
        docs, map_texts(lambda: _make_language_kernel(model), _RESULT_SCHEMA, "text")
    )


def likelihood_gradients(
    model: LanguageModel, words: WordFeatures, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed minus expected counts of each feature and transition, given each word's true label."""
    num_languages, num_features = model.weights.shape
    is_chain_start = run_start_mask(words.texts // _PASSAGES_PER_CHAIN)
    beliefs = model.beliefs(words, is_chain_start)
    residuals = np.eye(num_languages)[labels] - beliefs.marginals()
    entry_residuals = [
        np.bincount(words.codes, column, len(words.keys)) for column in residuals.T
    ]
    feature_gradients = [
        np.bincount(words.features, column[words.feature_entries], num_features)
        for column in entry_residuals
    ]
    observed_transitions = np.bincount(
        (labels[:-1] * num_languages + labels[1:])[~is_chain_start[1:]],
        minlength=num_languages**2,
    ).reshape(num_languages, num_languages)
    return (
        np.array(feature_gradients, np.float32),
        observed_transitions - beliefs.expected_transitions(),
    )


def _sample_passages(docs: DataFrame, config: TrainingConfig) -> list[Row]:
    labelled_df = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    top_languages_df = (
        labelled_df.groupBy("lang")
        .count()
        .orderBy(F.desc("count"), "lang")
        .limit(config.max_languages)
    )
    sampled_df = labelled_df.join(F.broadcast(top_languages_df), "lang")
    sampled_df = sampled_df.filter(
        F.pmod(F.xxhash64("text"), "count") < config.documents_per_language
    )
    passages = F.regexp_extract_all(
        F.make_valid_utf8("text"), F.lit(_PASSAGE_PATTERN), 0
    )
    passages_df = sampled_df.select(
        "lang", F.explode(passages).alias("passage")
    ).distinct()
    return (
        passages_df.orderBy(F.xxhash64("passage"), "lang")
        .limit(config.max_passages)
        .collect()
    )


def _fit_lexicon(
    batches: list[tuple[WordFeatures, np.ndarray]],
    num_languages: int,
    words_per_language: int,
) -> Lexicon:
    if not batches:
        return Lexicon(
            np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.uint64)
        )
    keys, key_indices = np.unique(
        np.concatenate([words.keys[words.codes] for words, _ in batches]),
        return_inverse=True,
    )
    labels = np.concatenate(
        [passage_labels[words.texts] for words, passage_labels in batches]
    )
    counts = np.bincount(
        key_indices * num_languages + labels, minlength=len(keys) * num_languages
    ).reshape(-1, num_languages)
    top_indices = np.unique(
        np.argsort(-counts, axis=0, kind="stable")[:words_per_language]
    )
    # Drop words seen only once: they would leak their label during training and not generalise.
    top_indices = top_indices[counts[top_indices].sum(axis=1) > 1]
    alphabet = np.unique(np.concatenate([words.letters for words, _ in batches]))
    return Lexicon(
        keys[top_indices],
        (counts[top_indices] / np.maximum(counts.sum(axis=0), 1)).argmax(axis=1),
        alphabet,
    )


def _make_language_kernel(model: LanguageModel) -> Kernel:
    extractor = WordFeatureExtractor(model.weights.shape[1])
    label_names = pa.array([*model.languages, UNDETERMINED])

    def predict_batch(texts: pa.Array) -> pa.Array:
        words = extractor.read(texts, model.lexicon)
        if model.languages:
            marginals = model.beliefs(words, run_start_mask(words.texts)).marginals()
        else:
            marginals = np.zeros((len(words.codes), 1))
        word_counts = np.bincount(words.texts, minlength=len(texts))
        has_known_letter = words.use_any(model.lexicon.alphabet)
        expected_counts = np.array(
            [
                np.bincount(words.texts, column * has_known_letter, len(texts))
                for column in marginals.T
            ]
        )
        word_labels = np.where(
            has_known_letter, marginals.argmax(axis=1), len(model.languages)
        )
        starts, lengths = find_runs(words.texts, word_labels)
        first_word = words.places[starts]
        last_word = words.places[starts + lengths - 1]
        spans = struct_array(
            lang=label_names.take(word_labels[starts]),
            first_word=first_word,
            last_word=last_word,
        )
        return struct_array(
            lang_pred=label_names.take(
                np.where(
                    word_counts > 0,
                    expected_counts.argmax(axis=0),
                    len(model.languages),
                )
            ),
            score=np.minimum(
                expected_counts.max(axis=0) / np.maximum(word_counts, 1), 1.0
            ),
            spans=list_array(
                counts_to_offsets(
                    np.bincount(words.texts[starts], minlength=len(texts))
                ),
                spans,
            ),
        )

    return predict_batch
