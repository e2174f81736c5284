"""Language identification for multilingual documents (based on Lui, Lau and Baldwin, 2014).

Each language is modelled as a distribution over the character trigrams of words, counted with Spark
from labelled texts, and each document as a mixture of languages. Expectation-maximisation (EM)
estimates the proportions from the trigram likelihoods of all words in the document. Languages are
then selected greedily by descending proportion, as long as each improves the log likelihood by more
than a penalty. A uniform background distribution, `und`, keeps text in an unknown script from being
attributed to a trained language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrays import lengths_to_offsets
from tillroll.llm.documents import sample_per_label, make_temp_column_name
from tillroll.llm.tasks import PerWorker, add_columns, map_slices

UNDETERMINED = "und"

_TRIGRAM_HASH_BITS = 17
_TRIGRAM_BUCKETS = 2**_TRIGRAM_HASH_BITS
# Fraction of each language's probability mass that is spread uniformly to cover unseen trigrams.
_SMOOTHING = 0.01
# Each letter appears in three trigrams, so multiplying their probabilities overcounts the evidence.
_INVERSE_TEMPERATURE = 0.5
# Floor on a word's likelihood relative to its best language, to limit any one word's influence.
_MIN_LIKELIHOOD = 1e-4
_EM_STEPS = 8


@dataclass(frozen=True)
class LanguageModel:
    """Log probabilities of hashed trigrams, with one row per language and `und` last."""

    languages: list[str]
    log_probabilities: np.ndarray


def train_language_model(
    labelled_docs: DataFrame, label: str = "lang", documents_per_language: int = 20_000
) -> LanguageModel:
    """Train a trigram model on up to roughly `documents_per_language` full texts per language.

    Rows labelled null or `und` are ignored, as are languages whose texts contain no letters.
    """
    sample_df, label_counts = sample_per_label(
        labelled_docs, label, documents_per_language
    )
    cell_counts = (
        map_slices(sample_df, _count_trigrams, "cell bigint, occurrences bigint")
        .groupBy("cell")
        .agg(F.sum("occurrences").alias("occurrences"))
        .toArrow()
    )
    counts = np.zeros((len(label_counts), _TRIGRAM_BUCKETS), np.float32)
    counts.flat[cell_counts["cell"].to_numpy()] = cell_counts["occurrences"].to_numpy()
    counts_by_lang = {
        lang: row
        for lang, row in zip(label_counts, counts)
        if row.any() and lang != UNDETERMINED
    }
    counts_by_lang[UNDETERMINED] = np.ones(_TRIGRAM_BUCKETS, np.float32)
    probs = np.stack([row / row.sum() for row in counts_by_lang.values()])
    return LanguageModel(
        list(counts_by_lang),
        np.log((1 - _SMOOTHING) * probs + _SMOOTHING / _TRIGRAM_BUCKETS),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, penalty: float = 2.0
) -> DataFrame:
    """Detect each document's languages and add `lang_pred`, `score` and `languages` columns.

    `languages` maps each selected language to its proportion of the words. `lang_pred` is the
    trained language with the largest proportion, with ties broken by name, and `score` is that
    proportion. An additional language is selected if it improves the log likelihood by more than
    `penalty` times the logarithm of the word count.

    Only the text is read, with no length limit, and all rows are preserved. A text that is null or
    has no letters gets `und`, a score of 0 and an empty map. If the model has no trained languages,
    every text gets `und` and a score of 0. Empty input produces empty output.
    """
    estimator = PerWorker(docs.sparkSession, _MixtureEstimator, model, penalty)
    schema = "lang_pred string, score double, languages map<string, double>"
    return add_columns(docs, lambda texts: estimator.get().infer(texts), schema)


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    wanted: list[str] | None = None,
    min_share: float = 0.5,
) -> DataFrame:
    """Keep rows, unchanged, where the `wanted` languages cover at least `min_share` of the words.

    `wanted` defaults to all trained languages. Texts without letters are always filtered out.
    """
    wanted = model.languages[:-1] if wanted is None else wanted
    row_col = make_temp_column_name(docs)
    identified_df = identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    shares = F.map_values(F.map_filter("languages", lambda lang, _: lang.isin(wanted)))
    total_share = F.aggregate(shares, F.lit(0.0), lambda acc, x: acc + x)
    return identified_df.filter((total_share > 0) & (total_share >= min_share)).select(
        f"{row_col}.*"
    )


class _WordTrigrams:
    """Hashed trigrams centred on each letter in a batch. Words are lowercased runs of letters."""

    def __init__(self, texts: pa.Array):
        texts = pc.utf8_lower(texts)
        joined = " ".join(["", *texts.to_numpy(zero_copy_only=False), ""])
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        alphabet = np.arange(code_points.max() + 1, dtype=np.uint32)
        code_points = (alphabet * np.strings.isalpha(alphabet.view("U1"))).take(
            code_points
        )
        left = code_points[:-2]
        centre = code_points[1:-1]
        right = code_points[2:]
        letter_indices = np.flatnonzero(centre)
        hashes = left * 0x9E3779B1 + centre * 0x85EBCA77 + right * 0xC2B2AE3D

        self.grams = (hashes[letter_indices] >> (32 - _TRIGRAM_HASH_BITS)).astype(
            np.intp
        )
        self.word_starts = np.flatnonzero(left[letter_indices] == 0)
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        gram_offsets = np.searchsorted(letter_indices, text_offsets)
        self.grams_per_text = np.diff(gram_offsets)
        self.words_per_text = np.diff(np.searchsorted(self.word_starts, gram_offsets))


def _count_trigrams(texts: pa.Array, labels: pa.Array) -> tuple:
    trigrams = _WordTrigrams(texts)
    cells = (
        np.repeat(labels.to_numpy() * _TRIGRAM_BUCKETS, trigrams.grams_per_text)
        + trigrams.grams
    )
    counts = np.bincount(cells)
    return np.flatnonzero(counts), counts[counts > 0]


class _MixtureEstimator:
    def __init__(self, model: LanguageModel, penalty: float):
        self._names = pa.array(model.languages)
        self._weights = model.log_probabilities * np.float32(_INVERSE_TEMPERATURE)
        self._penalty = penalty

    def infer(self, texts: pa.Array) -> tuple:
        """Compute the `lang_pred`, `score` and `languages` columns for a batch of texts."""
        trigrams = _WordTrigrams(texts)
        n_trained = len(self._names) - 1
        has_words = trigrams.words_per_text > 0
        shares = np.zeros((len(texts), n_trained + 1))
        top_lang = np.full(len(texts), n_trained)
        if has_words.any() and n_trained:
            likelihoods = self._likelihoods(trigrams)
            n_words = trigrams.words_per_text[has_words]
            uniform_shares = np.ones((n_trained + 1, len(n_words)), np.float32)
            full_mixture, _ = _run_em(likelihoods, n_words, uniform_shares, _EM_STEPS)
            selected = self._select(likelihoods, n_words, full_mixture)
            shares[has_words] = (selected / selected.sum(0, dtype=float)).T
            top_lang[has_words] = np.where(
                selected[:-1].any(0), selected, full_mixture
            )[:-1].argmax(0)

        score = np.where(
            top_lang < n_trained, shares[np.arange(len(texts)), top_lang], 0
        )
        is_present = shares > 0
        offsets = lengths_to_offsets(is_present.sum(1)).astype(np.int32)
        names = self._names.take(np.nonzero(is_present)[1])
        languages = pa.MapArray.from_arrays(offsets, names, shares[is_present])
        return self._names.take(top_lang), score, languages

    def _likelihoods(self, trigrams: _WordTrigrams) -> np.ndarray:
        """Return a (languages, words) likelihood matrix, relative to each word's best language."""
        log_likelihoods = np.stack(
            [
                np.add.reduceat(row.take(trigrams.grams), trigrams.word_starts)
                for row in self._weights
            ]
        )
        return np.maximum(
            np.exp(log_likelihoods - log_likelihoods.max(0)), _MIN_LIKELIHOOD
        )

    def _select(
        self, likelihoods: np.ndarray, n_words: np.ndarray, full_mixture: np.ndarray
    ) -> np.ndarray:
        """Greedily select each document's languages and return their proportions."""
        ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
        best_shares = np.zeros_like(full_mixture)
        best_scores = np.full(len(n_words), -np.inf)
        active_docs = np.arange(len(n_words))
        for n_langs in range(1, len(full_mixture) + 1):
            initial_shares = full_mixture[:, active_docs] * (
                ranks[:, active_docs] < n_langs
            )
            shares, scores = _run_em(
                likelihoods, n_words, initial_shares, _EM_STEPS // 2 * (n_langs > 1)
            )
            scores -= n_langs * self._penalty * np.log1p(n_words)
            improved = scores > best_scores[active_docs]
            if not improved.any():
                break
            likelihoods = likelihoods.compress(np.repeat(improved, n_words), axis=1)
            active_docs = active_docs[improved]
            n_words = n_words[improved]
            best_shares[:, active_docs], best_scores[active_docs] = (
                shares[:, improved],
                scores[improved],
            )
        return best_shares


def _run_em(
    likelihoods: np.ndarray, n_words: np.ndarray, shares: np.ndarray, n_steps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM and return the (languages, documents) proportions and per-document log likelihoods."""
    doc_offsets = lengths_to_offsets(n_words)[:-1]
    shares = shares / shares.sum(0)
    for _ in range(n_steps):
        responsibilities = np.repeat(shares, n_words, axis=1) * likelihoods
        responsibilities /= responsibilities.sum(0)
        shares = np.add.reduceat(
            responsibilities, doc_offsets, axis=1
        ) / n_words.astype(np.float32)
    mixture_likelihoods = (np.repeat(shares, n_words, axis=1) * likelihoods).sum(0)
    return shares, np.add.reduceat(
        np.log(mixture_likelihoods), doc_offsets, dtype=float
    )
