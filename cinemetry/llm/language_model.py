"""A hidden Markov language model, trained with Baum-Welch on the full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end-of-text token. Hidden states emit
frequent words directly. All other words map to a single rare symbol, within which each word's probability
is based on its own count. The model therefore covers the full vocabulary while broadcasting only a
fixed-size part: rare word counts stay in a DataFrame and are joined.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
    size,
    when,
)

from cinemetry.llm.columns import temp_column_names, sanitize_text
from cinemetry.llm.markov import HiddenMarkovModel
from cinemetry.llm.tasks import (
    map_batches,
    apply_text_udf,
    positions_in,
    struct_array,
    sum_over_batches,
    iter_text_slices,
)
from cinemetry.llm.words import Words, counts_to_offsets
from cinemetry.operators.joins import lookup_join
from cinemetry.sources.scratch import materialize, stash

# Additive smoothing pseudo-count for every token, including the out-of-vocabulary token.
SMOOTHING = 0.1

# Symbols are stored as uint16. The first two are reserved for the end-of-text token and rare words.
_END, _RARE = 0, 1
MAX_FREQUENT_WORDS = 2**16 - 2
_MAX_FREQUENT_WORD_BYTES = 64

_PARTIAL_SCORES_SCHEMA = (
    "n_tokens long, by_states double, by_counts double, rare_words array<string>"
)


@dataclass(frozen=True)
class Alphabet:
    """The HMM symbols (end-of-text, rare and the frequent ``words``) with their counts and pseudo-counts."""

    words: pa.Array
    counts: np.ndarray
    pseudo_counts: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """The smoothed count of each symbol."""
        return self.counts + self.pseudo_counts

    def symbols(self, words: Words) -> np.ndarray:
        """Map each word to its symbol id."""
        return (positions_in(words.distinct, self.words) + _RARE + 1).astype(np.uint16)[
            words.codes
        ]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``history`` holds the log10 likelihood of the training symbols before each pass."""

    alphabet: Alphabet
    chain: HiddenMarkovModel
    rare_counts: DataFrame
    history: tuple[float, ...]

    @property
    def train_tokens(self) -> int:
        """The number of tokens the model was trained on."""
        return int(self.alphabet.counts.sum())


def train(
    docs: DataFrame,
    states: int = 8,
    passes: int = 4,
    frequent_words: int = MAX_FREQUENT_WORDS,
    seed: int = 0,
    text_col: str = "text",
) -> LanguageModel:
    """Train a model on the full text of every row in ``docs``, including duplicates.

    Each of the ``passes`` computes expected counts per partition and sums them in a shuffle. A null or
    empty text contributes only the end-of-text token. Empty input produces a model with no known tokens.
    """
    if not 0 <= frequent_words <= MAX_FREQUENT_WORDS:
        raise ValueError(f"frequent_words must lie between 0 and {MAX_FREQUENT_WORDS}")
    texts = docs.select(sanitize_text(text_col).alias("text"))
    alphabet, rare_counts = _build_vocabulary(texts, frequent_words)
    alphabet_bc = docs.sparkSession.sparkContext.broadcast(alphabet)
    encoded = stash(
        texts.select(
            apply_text_udf(
                lambda batch: _encode(alphabet_bc.value, batch), "binary", texts.text
            ).alias("of")
        )
    )

    hmm = HiddenMarkovModel.first_guess(alphabet.weights, states, seed)
    history = []
    for _ in range(passes if encoded.row_count else 0):
        counts = _expected_counts(hmm, encoded.rows)
        hmm = hmm.reestimated(counts, alphabet.pseudo_counts)
        history.append(float(counts[-1]))
    encoded.folder.remove()
    return LanguageModel(alphabet, hmm, rare_counts, tuple(history))


def score(model: LanguageModel, docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Score each row of ``docs``, dropping the text column and adding or replacing these columns:

    - ``n_tokens``, ``n_known``: the number of tokens, and how many of them were seen in training;
    - ``base_score``: the log10 probability of the full text under a smoothed unigram baseline;
    - ``score``: its exact log10 probability under the model, marginalized over all state paths.

    A null or empty text has one token. Rows are scored independently, so null and duplicate ids are safe.
    A model trained on empty input treats every token as out-of-vocabulary, and both scores are 0.
    """
    row_id_col, partial_col, known_col, gain_col = temp_column_names(
        docs, "row", "partial", "known", "gain"
    )
    model_bc = docs.sparkSession.sparkContext.broadcast((model.alphabet, model.chain))
    partial_scores = apply_text_udf(
        lambda batch: _score_symbols(*model_bc.value, batch),
        _PARTIAL_SCORES_SCHEMA,
        sanitize_text(text_col),
    )
    scored = materialize(
        docs.withColumn(partial_col, partial_scores)
        .drop(text_col)
        .withColumn(row_id_col, monotonically_increasing_id())
    )

    partial = col(partial_col)
    rare_occurrences = scored.select(
        row_id_col, explode(partial["rare_words"]).alias("word")
    )
    rare_sums = (
        lookup_join(rare_occurrences, model.rare_counts, ["word"])
        .groupBy(row_id_col)
        .agg(
            F.count("*").alias(known_col),
            F.sum(log10(1 + col("n") / SMOOTHING)).alias(gain_col),
        )
    )
    with_rare_count = scored.withColumn(
        partial_col,
        partial.withField("n_rare", size(partial["rare_words"])).dropFields(
            "rare_words"
        ),
    )

    # Score every rare word as out-of-vocabulary first; ``gain_col`` corrects for those seen in training.
    oov_log10_prob = math.log10(SMOOTHING / model.alphabet.weights[_RARE])
    rare_log10_prob = partial["n_rare"] * oov_log10_prob + coalesce(gain_col, lit(0.0))
    metrics = {
        "n_known": partial["n_tokens"]
        - partial["n_rare"]
        + coalesce(known_col, lit(0)),
        "base_score": partial["by_counts"] + rare_log10_prob,
        "score": partial["by_states"] + rare_log10_prob,
    }
    metrics = {
        name: when(lit(model.train_tokens > 0), value).otherwise(0)
        for name, value in metrics.items()
    }
    joined = with_rare_count.join(rare_sums, row_id_col, "left")
    return joined.withColumns({"n_tokens": partial["n_tokens"], **metrics}).drop(
        row_id_col, partial_col, known_col, gain_col
    )


def _build_vocabulary(
    texts: DataFrame, frequent_words: int
) -> tuple[Alphabet, DataFrame]:
    """Count tokens and split the vocabulary into frequent and rare words. The empty string marks end-of-text."""
    is_end = col("word") == ""
    token_counts = stash(
        map_batches(texts, _count_tokens, "word string, n long")
        .groupBy("word")
        .agg(F.sum("n").alias("n")),
        tokens=coalesce(F.sum("n"), lit(0)),
        ends=coalesce(F.sum(when(is_end, col("n"))), lit(0)),
        words=count_if(~is_end),
    )
    is_short = octet_length("word").between(1, _MAX_FREQUENT_WORD_BYTES)
    is_frequent = is_short & (
        col("n")
        > _find_rare_count_threshold(token_counts.rows.where(is_short), frequent_words)
    )
    frequent = token_counts.rows.where(is_frequent).toArrow().sort_by("word")

    totals = token_counts.observed
    counts = frequent["n"].to_numpy()
    n_rare_tokens = totals["tokens"] - totals["ends"] - counts.sum()
    n_rare_words = totals["words"] - len(counts)
    alphabet = Alphabet(
        frequent["word"].combine_chunks().cast(pa.string()),
        np.concatenate([[totals["ends"], n_rare_tokens], counts]),
        SMOOTHING * np.concatenate([[1, n_rare_words + 1], np.ones(len(counts))]),
    )
    return alphabet, token_counts.rows.where(~is_frequent & ~is_end)


def _find_rare_count_threshold(counts: DataFrame, frequent_words: int) -> int:
    """Return the smallest positive count that at most ``frequent_words`` words exceed."""
    cumulative_words = 0
    for count, n_words in (
        counts.groupBy("n").count().orderBy(desc("n")).take(frequent_words + 1)
    ):
        cumulative_words += n_words
        if cumulative_words > frequent_words:
            return count
    return 1


def _expected_counts(hmm: HiddenMarkovModel, encoded: DataFrame) -> np.ndarray:
    hmm_bc = encoded.sparkSession.sparkContext.broadcast(hmm)

    def compute_batch_counts(batch: pa.RecordBatch) -> np.ndarray:
        return hmm_bc.value.expected_counts(
            [np.frombuffer(sequence, np.uint16) for sequence in batch[0].to_pylist()]
        )

    counts = sum_over_batches(encoded, compute_batch_counts, hmm.count_size)
    hmm_bc.unpersist()
    return counts


def _count_tokens(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    slice_counts = pa.concat_arrays(
        [
            Words(pc.ascii_lower(texts)).flat.value_counts()
            for texts in iter_text_slices(batch[0])
        ]
    )
    words = slice_counts.field("values").dictionary_encode()
    counts = np.bincount(
        words.indices.to_numpy(), slice_counts.field("counts").to_numpy()
    ).astype(np.int64)
    yield pa.record_batch({"word": words.dictionary, "n": counts})
    yield pa.record_batch({"word": [""], "n": [len(batch)]})


def _to_symbol_sequences(words: Words, symbols: np.ndarray) -> list[np.ndarray]:
    terminated = np.insert(symbols, words.offsets[1:], _END)
    return np.split(terminated, np.cumsum(words.counts + 1))[:-1]


def _encode(alphabet: Alphabet, texts: pa.Array) -> pa.Array:
    words = Words(pc.ascii_lower(texts))
    return pa.array(
        [
            sequence.tobytes()
            for sequence in _to_symbol_sequences(words, alphabet.symbols(words))
        ],
        pa.binary(),
    )


def _score_symbols(
    alphabet: Alphabet, hmm: HiddenMarkovModel, texts: pa.Array
) -> pa.StructArray:
    words = Words(pc.ascii_lower(texts))
    symbols = alphabet.symbols(words)
    log10_probs = np.log10(alphabet.weights / alphabet.weights.sum())
    is_rare = symbols == _RARE
    return struct_array(
        n_tokens=words.counts + 1,
        by_states=hmm.log10_likelihoods(_to_symbol_sequences(words, symbols)),
        by_counts=words.sum_per_text(log10_probs[symbols]) + log10_probs[_END],
        rare_words=pa.ListArray.from_arrays(
            counts_to_offsets(words.sum_per_text(is_rare)), words.flat.filter(is_rare)
        ),
    )
