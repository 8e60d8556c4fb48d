"""Score texts with a class-based bigram language model (Brown et al., 1992).

P(word | previous) = P(class of word | class of previous) * P(word | class of word). Words are identified by a 64-bit
hash. The vocabulary, which holds each word's count and class, is a DataFrame that is never collected or broadcast.

Texts are stored in dictionary-encoded batches: a list of distinct words plus each token's index into that list. Only
the dictionaries are joined with the vocabulary, and the matches are cogrouped with the stored batch. A word is thus
shuffled once per batch that contains it, regardless of its frequency, and the tokens are never shuffled.

A text is tokenized into its words followed by an end-of-text token. Null texts are treated as empty, and even a very
long text is processed by a single task. Every row is a separate text, even if its id is null or duplicated, and other
columns are ignored. Frequency ties are broken by word hash, and a word only moves to a strictly better class, so the
model does not depend on row order or partitioning. A model trained on empty input has an empty vocabulary but can
still score any text.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count_if,
    desc,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    when,
)

from studypace.llm.arrays import (
    split_batches_by_bytes,
    list_array,
    counts_to_offsets,
    pack_integers,
    unpack_integers,
)
from studypace.llm.bigram_tiles import PACKED_COUNTS_SCHEMA, TileGrid
from studypace.llm.word_classes import exchange_clustering
from studypace.llm.words import split_words
from studypace.operators.large_groups import number_sorted_rows
from studypace.sources.workspace import Materializer, drafts, materialize

# Capped because the class transition matrix is collected to the driver and sent to every task.
MAX_CLASSES = 1024

_END = 0
# Clustering units 1 to 256 bucket words by their last byte. Frequent words follow, one unit each, by descending count.
_SUFFIX_BUCKETS = 256
# Additive smoothing for the count of every word, and of one unseen word per class.
_EMISSION_PRIOR = 0.5
_BATCH_SCHEMA = "doc_ids array<long>, tokens binary, word array<long>, ending array<short>, times array<int>"


class ClassModel:
    """A class-based bigram model trained on the ``text`` column of all rows in ``training``.

    Words that occur at least ``min_count`` times are clustered individually, so 1 includes every word. Rare and unseen
    words are clustered by their last byte, which captures suffix and punctuation and is more informative than a few
    bigrams. Emission probabilities always use the word's own count. ``portion_bytes`` limits the batch size, and thus
    task memory, without affecting the results.

    ``vocabulary`` holds each word's hash (``word``), count (``times``) and ``word_class``.
    ``transitions`` is the matrix of class bigram counts.
    """

    def __init__(
        self,
        training: DataFrame,
        classes: int = 64,
        rounds: int = 6,
        min_count: int = 16,
        portion_bytes: int = 16 << 20,
    ):
        if not 2 <= classes <= MAX_CLASSES:
            raise ValueError(
                f"A model has a class for the end of a text, and 1 to {MAX_CLASSES - 1} for words"
            )

        def get_initial_class(unit: Column) -> Column:
            """Assign the most frequent words one class each, and all other words the last class."""
            rank = when(unit == _END, _END).when(
                unit > _SUFFIX_BUCKETS, unit - _SUFFIX_BUCKETS
            )
            return least(rank, lit(classes - 1))

        self._portion_bytes = portion_bytes
        with drafts(training.sparkSession) as store:
            batches = self._stored_portions(
                training.select(lit(None).alias("doc_id"), "text"), store
            )
            by_word = batches.select(
                inline(arrays_zip("word", "ending", "times"))
            ).groupBy("word")
            words = store(
                by_word.agg(
                    F.min("ending").alias("ending"), F.sum("times").alias("times")
                ),
                "words",
            )
            is_frequent = col("times") >= min_count
            num_frequent_words, num_tokens = words.agg(
                count_if(is_frequent), F.sum("times")
            ).first()
            ranked_words = number_sorted_rows(
                words.filter(is_frequent).orderBy(desc("times"), "word"), "rank"
            )
            word_units = ranked_words.select(
                "word", "times", (col("rank") + _SUFFIX_BUCKETS).alias("unit")
            )

            grid = TileGrid.of(
                1 + _SUFFIX_BUCKETS + num_frequent_words, num_tokens or 0, classes
            )
            counts = _count_bigrams(batches, word_units.select("word", "unit"), grid)
            unit_classes, self.transitions = exchange_clustering(
                counts, grid, get_initial_class, classes, rounds, store
            )

            suffix_rows = unit_classes.filter(
                col("unit").between(1, _SUFFIX_BUCKETS)
            ).collect()
            self._ending_classes = [word_class for _, word_class in sorted(suffix_rows)]
            suffix_class = get(
                lit(self._ending_classes), col("ending").cast("int")
            ).cast("short")
            rare_words = words.filter(~is_frequent).select(
                "word", "times", suffix_class.alias("word_class")
            )
            frequent_words = word_units.join(unit_classes, "unit").drop("unit")
            self.vocabulary = materialize(
                frequent_words.unionByName(rare_words), "vocabulary"
            )
        class_sizes = dict(self.vocabulary.groupBy("word_class").count().collect())
        self._class_words = np.array(
            [class_sizes.get(word_class, 0) for word_class in range(classes)]
        )

    @property
    def train_tokens(self) -> int:
        return int(self.transitions.sum())

    def classes_of(self, text: str) -> list[int]:
        """Return the class of each token in ``text``."""
        words = split_words(pa.array([text]))
        hashes = words.hashes()
        hashes_df = self.vocabulary.sparkSession.createDataFrame(
            pa.table({"word": hashes})
        )
        lookup = dict(
            self.vocabulary.join(hashes_df, "word")
            .select("word", "word_class")
            .collect()
        )
        classes = [
            lookup.get(word, self._ending_classes[suffix])
            for word, suffix in zip(hashes, words.last_bytes())
        ]
        return [*(classes[index] for index in words.sequence), _END]

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the whole text.
        ``base_score`` is a baseline: the log10 probability under an add-one unigram model of the training text.
        """
        suffix_classes = np.array(self._ending_classes, np.int16)
        step_scores = self._step_scores()
        num_end_tokens = int(self.transitions[_END].sum())
        unigram_total = (
            self.train_tokens + self._class_words.sum() + (num_end_tokens > 0) + 1
        )

        def score_batch(batch: pa.Table, matches: pa.Table) -> pa.Table:
            tokens = unpack_integers(batch["tokens"][0].as_py())
            word_indices = matches["place"].to_numpy()
            classes = np.insert(
                suffix_classes[batch["ending"][0].values.to_numpy()], 0, _END
            )
            counts = np.zeros(len(classes), np.int64)
            counts[_END], counts[word_indices] = (
                num_end_tokens,
                matches["times"].to_numpy(),
            )
            classes[word_indices] = matches["word_class"].to_numpy()
            offsets = np.flatnonzero(np.roll(tokens == _END, 1))
            class_ids = classes[tokens]
            emission = np.where(
                classes == _END, 0, np.log10(counts / _EMISSION_PRIOR + 1)
            )
            return pa.table(
                {
                    "doc_id": batch["doc_ids"][0].values,
                    "n_tokens": np.diff(offsets, append=len(tokens)),
                    "n_known": np.add.reduceat(
                        (counts > 0)[tokens], offsets, dtype=np.int64
                    ),
                    "base_score": np.add.reduceat(
                        np.log10((counts + 1) / unigram_total)[tokens], offsets
                    ),
                    "score": np.add.reduceat(
                        emission[tokens]
                        + step_scores[np.roll(class_ids, 1), class_ids],
                        offsets,
                    ),
                }
            )

        schema = (
            "doc_id long, n_tokens long, n_known long, base_score double, score double"
        )
        with drafts(documents.sparkSession) as store:
            batches = self._stored_portions(documents, store)
            scores = materialize(
                _map_with_word_lookup(batches, self.vocabulary, score_batch, schema),
                "scores",
            )
        return scores.withColumn(
            "perplexity", F.pow(lit(10.0), -col("score") / col("n_tokens"))
        )

    def _stored_portions(self, documents: DataFrame, store: Materializer) -> DataFrame:
        """Dictionary-encode the documents and materialize one row per batch, keyed by ``portion``.

        ``tokens`` holds 1-based indices into the batch's word list, with 0 marking the end of a text.
        """
        portion_bytes = self._portion_bytes

        def encode_batches(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(record_batches, portion_bytes):
                words = split_words(batch["text"])
                tokens = np.insert(
                    words.sequence + 1, counts_to_offsets(words.counts)[1:], _END
                )
                num_distinct = np.array([len(words.spellings)])
                yield pa.record_batch(
                    {
                        "doc_ids": list_array(np.array([len(batch)]), batch["doc_id"]),
                        "tokens": [pack_integers(tokens)],
                        "word": list_array(num_distinct, words.hashes()),
                        "ending": list_array(
                            num_distinct, words.last_bytes().astype(np.int16)
                        ),
                        "times": list_array(
                            num_distinct, np.bincount(words.sequence).astype(np.int32)
                        ),
                    }
                )

        batches = documents.select(col("doc_id").cast("long"), "text").mapInArrow(
            encode_batches, _BATCH_SCHEMA
        )
        return store(
            batches.withColumn("portion", monotonically_increasing_id()),
            "portions",
            bucketed_by="portion",
        )

    def _step_scores(self) -> np.ndarray:
        """Return the log10 probability of each class transition followed by emitting an unseen word or end token."""
        class_totals = self.transitions.sum(axis=1)
        num_classes = len(self.transitions)
        class_priors = (class_totals + 1) / (class_totals.sum() + num_classes)
        transition_probs = (self.transitions + num_classes * class_priors) / (
            class_totals[:, None] + num_classes
        )
        unseen_probs = _EMISSION_PRIOR / (
            class_totals + _EMISSION_PRIOR * (self._class_words + 1)
        )
        unseen_probs[_END] = 1
        return np.log10(transition_probs * unseen_probs)


def _count_bigrams(
    batches: DataFrame, word_units: DataFrame, grid: TileGrid
) -> DataFrame:
    def count_batch(batch: pa.Table, matches: pa.Table) -> pa.Table:
        units = np.insert(
            1 + batch["ending"][0].values.to_numpy().astype(np.int64), 0, _END
        )
        units[matches["place"].to_numpy()] = matches["unit"].to_numpy()
        return grid.count(
            units,
            unpack_integers(batch["tokens"][0].as_py()),
            batch["portion"][0].as_py(),
        )

    return _map_with_word_lookup(batches, word_units, count_batch, PACKED_COUNTS_SCHEMA)


def _map_with_word_lookup(
    batches: DataFrame,
    lookup: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each batch and its matching ``lookup`` rows, with each word's 1-based index in ``place``."""
    batch_words = batches.select(
        col("portion").alias("asker"), posexplode("word").alias("place", "word")
    )
    matches = (
        batch_words.join(lookup, "word")
        .withColumn("place", col("place") + 1)
        .drop("word")
    )
    grouped_batches = batches.select("portion", "doc_ids", "tokens", "ending").groupBy(
        "portion"
    )
    return grouped_batches.cogroup(matches.groupBy("asker")).applyInArrow(func, schema)
