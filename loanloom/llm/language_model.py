"""Train a log-bilinear language model on a corpus and use it to score documents.

Text is tokenized into ASCII-lowercased words plus one end token. The network predicts *symbols*: the end token, one of
the most frequent words, or one of the suffix classes that cover all other words. A word's probability within its class
comes from exact counts with add-one smoothing, with one pseudocount reserved for unseen words. Probabilities therefore
sum to one over a vocabulary of any size, while the network size stays fixed.

The vocabulary is a Spark table. A bounded list of the most frequent words is broadcast, and rarer words are looked up
with a join. Training uses parameter averaging: each task trains on its own partition and Spark averages the results.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.batches import (
    Batches,
    chunks,
    get_bytes_and_offsets,
    iter_with_memory_release,
)
from loanloom.llm.documents import TEXT
from loanloom.llm.log_bilinear import LogBilinear
from loanloom.operators.hot_keys import HotKeys
from loanloom.sources.sinks import require_new
from loanloom.workspace import materialize

SUFFIX_CLASSES = 251
END_TOKEN_ID = SUFFIX_CLASSES
# Longer words are excluded from the broadcast word list to bound its size in bytes.
MAX_LISTED_BYTES = 64

_FIRST_WORD_ID = END_TOKEN_ID + 1
_TEXT_BYTES_PER_BATCH = 8 * 2**20
# Each epoch is split into rounds by document hash. Small initial rounds synchronize embeddings across tasks early.
_PART_BOUNDS = (0, 1, 8, 64)


@dataclass(frozen=True)
class ModelOptions:
    """Language model hyperparameters.

    ``symbol_words`` is the number of words with their own embeddings. ``listed_words`` caps the broadcast word list
    and only affects speed.
    """

    symbol_words: int = 772
    context: int = 2
    dimension: int = 16
    noise_samples: int = 16
    learning_rate: float = 0.2
    epochs: int = 1
    seed: int = 0
    listed_words: int = 2**18


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and its ``vocabulary`` table (``word``, ``uses``).

    ``n_tokens`` and ``n_types`` are the total and distinct token counts of the training corpus.
    """

    options: ModelOptions
    vocabulary: DataFrame
    n_tokens: int
    n_types: int
    # The most frequent words with their counts, in descending order, and the total smoothed word count per symbol.
    listed: pa.Table
    symbol_mass: np.ndarray
    parameters: np.ndarray


def train_language_model(
    docs: DataFrame, options: ModelOptions = ModelOptions()
) -> LanguageModel:
    """Build the vocabulary and train the network on every token in ``docs``.

    Null text is treated as empty and contributes only an end token. Duplicate rows are all counted, word frequency ties
    are broken in ascending word order, and other columns are ignored. Empty input gives a roughly uniform distribution
    over symbols. Counts are exact, and training is deterministic for a given seed and partitioning.
    """
    if (
        _FIRST_WORD_ID + options.symbol_words
    ) ** options.context >= 2**63 or options.listed_words < options.symbol_words:
        raise ValueError(
            "A context must fit 63 bits, and every symbol word must be listed."
        )
    texts = docs.selectExpr(
        f"pmod(xxhash64(doc_id, text), {_PART_BOUNDS[-1]}) as part", f"{TEXT} as text"
    )
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, suffix int, uses bigint"
    )
    vocabulary = materialize(
        partial_counts.groupBy("word", "suffix").agg(F.sum("uses").alias("uses"))
    )
    top_words = _get_most_frequent_words(
        vocabulary, options.symbol_words, options.listed_words
    )

    n_docs = docs.count()
    symbol_words = top_words.slice(0, options.symbol_words)
    mass = np.concatenate(
        [np.ones(SUFFIX_CLASSES), [n_docs + 1], symbol_words["uses"].to_numpy() + 1]
    )
    np.subtract.at(mass, symbol_words["suffix"].to_numpy(), mass[_FIRST_WORD_ID:])
    classes = (
        vocabulary.groupBy("suffix")
        .agg(F.sum("uses").alias("uses"), F.count("*").alias("words"))
        .collect()
    )
    for row in classes:
        mass[row.suffix] += row.uses + row.words

    parameters = LogBilinear.initial_parameters(
        len(mass), options.context, options.dimension, options.seed
    )
    for epoch, (low, high) in product(range(options.epochs), pairwise(_PART_BOUNDS)):
        shard = texts.filter(f"part >= {low} and part < {high}").select("text")
        parameters = _run_training_round(
            shard,
            symbol_words["word"].to_pylist(),
            mass,
            parameters,
            options,
            (epoch, low),
        )
    n_tokens = n_docs + sum(row.uses for row in classes)
    n_types = min(n_docs, 1) + sum(row.words for row in classes)
    return LanguageModel(
        options,
        vocabulary.drop("suffix"),
        n_tokens,
        n_types,
        top_words,
        mass,
        parameters,
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each input row.

    ``score`` is the log10 probability of the full text under the model, and ``base_score`` is the same under an add-one
    smoothed unigram baseline. ``n_known`` counts tokens seen in training. Null text is treated as empty, rows are
    scored independently regardless of ID, empty input returns no rows, and other columns are ignored.
    """
    options = model.options
    mass = model.symbol_mass
    parameters = model.parameters
    vocab_bc = docs.sparkSession.sparkContext.broadcast(model.listed)

    def score_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(
            mass / mass.sum(), options.context, options.dimension, parameters
        )
        top_words = vocab_bc.value["word"].combine_chunks()
        top_log_counts = np.log1p(vocab_bc.value["uses"].to_numpy())

        def score_chunk(chunk: pa.RecordBatch) -> pa.RecordBatch:
            words, offsets = _split_words(chunk["text"])
            ranks = _lookup_ranks(words, top_words)
            contexts, targets = _build_examples(words, offsets, ranks, options)
            starts = offsets[:-1] + np.arange(len(chunk))
            symbol_log_scores = (
                network.log_probabilities(contexts, targets) - np.log(mass)[targets]
            )
            log_counts = np.insert(
                np.append(top_log_counts, 0)[ranks],
                offsets[1:],
                math.log(mass[END_TOKEN_ID]),
            )
            rare_indexes = np.flatnonzero(ranks < 0)
            columns = {
                "doc_id": chunk["doc_id"],
                "n_tokens": np.diff(offsets) + 1,
                "symbol_log": np.add.reduceat(symbol_log_scores, starts),
                "count_log": np.add.reduceat(log_counts, starts),
                "rare": pa.ListArray.from_arrays(
                    np.searchsorted(rare_indexes, offsets), words.take(rare_indexes)
                ),
            }
            return pa.record_batch(columns)

        return iter_with_memory_release(
            map(score_chunk, chunks(batches, "text", _TEXT_BYTES_PER_BATCH))
        )

    texts = docs.selectExpr("bigint(doc_id) as doc_id", f"{TEXT} as text")
    schema = "doc_id bigint, n_tokens bigint, symbol_log double, count_log double, rare array<binary>"
    partial_scores = materialize(
        texts.mapInArrow(score_partition, schema).withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    # The join can be skewed: a word that is too long to broadcast, or out of vocabulary, may be in every document.
    rare_words = partial_scores.selectExpr("row", "explode(rare) as word")
    hot_keys = HotKeys(rare_words, ["word"])
    rare_counts = (
        hot_keys.salt(rare_words, "salt", "row")
        .join(
            hot_keys.replicate(model.vocabulary, "salt").hint("merge"), ["word", "salt"]
        )
        .groupBy("row")
        .agg(F.count("*").alias("rare_known"), F.sum(F.log1p("uses")).alias("rare_log"))
    )
    known_count_expr = f"n_tokens - size(rare) - {int(model.n_tokens == 0)}"
    log_count_expr = "(count_log + coalesce(rare_log, 0))"
    scored = partial_scores.withColumn("listed_known", F.expr(known_count_expr)).join(
        rare_counts, "row", "left"
    )
    return scored.selectExpr(
        "doc_id",
        "n_tokens",
        "listed_known + coalesce(rare_known, 0) as n_known",
        f"({log_count_expr} - n_tokens * ln({model.n_tokens + model.n_types + 1})) / ln(10) as base_score",
        f"({log_count_expr} + symbol_log) / ln(10) as score",
    ).withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


def save_language_model(model: LanguageModel, path: str) -> None:
    """Save a model to the new folder ``path`` as the Parquet tables ``vocabulary`` and ``network``, in that order."""
    spark = model.vocabulary.sparkSession
    require_new(spark, path)
    model.vocabulary.write.parquet(f"{path}/vocabulary")
    network = {
        name: [getattr(model, name)]
        for name in ("n_tokens", "n_types", "symbol_mass", "parameters")
    }
    network["options"] = [json.dumps(asdict(model.options))]
    spark.createDataFrame(pa.table(network)).write.parquet(f"{path}/network")


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by ``save_language_model``. It produces the same scores as the original."""
    network = spark.read.parquet(f"{path}/network").first()
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    options = ModelOptions(**json.loads(network.options))
    top_words = _get_most_frequent_words(
        vocabulary, options.symbol_words, options.listed_words
    )
    arrays = map(np.array, (network.symbol_mass, network.parameters))
    return LanguageModel(
        options, vocabulary, network.n_tokens, network.n_types, top_words, *arrays
    )


def _count_words(batches: Batches) -> Iterator[pa.RecordBatch]:
    def count_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        chunk_counts = [
            _split_words(chunk["text"])[0].value_counts()
            for chunk in chunks([batch], "text", 2 * 2**20)
        ]
        words, counts = pa.concat_arrays(chunk_counts).flatten()
        del chunk_counts
        words = words.dictionary_encode()
        counts = np.bincount(words.indices, counts).astype(np.int64)
        return pa.record_batch(
            [words.dictionary, _suffix_classes(words.dictionary), counts],
            ["word", "suffix", "uses"],
        )

    return iter_with_memory_release(map(count_batch, batches))


def _get_most_frequent_words(
    vocabulary: DataFrame, min_words: int, max_words: int
) -> pa.Table:
    """Return the most frequent words in descending order of count.

    Tied words are included or excluded together to avoid a large sort, except as needed to reach ``min_words``.
    """
    short_words = vocabulary.filter(f"octet_length(word) <= {MAX_LISTED_BYTES}")
    histogram = (
        short_words.groupBy("uses")
        .count()
        .orderBy(F.desc("uses"))
        .limit(max_words)
        .toArrow()
    )
    cutoff = (
        histogram["uses"]
        .to_numpy()[np.cumsum(histogram["count"].to_numpy()) <= max_words]
        .min(initial=2**62)
    )
    words = short_words.filter(f"uses >= {cutoff}").toArrow()
    if len(words) < min_words:
        extra_words = (
            short_words.filter(f"uses < {cutoff}")
            .orderBy(F.desc("uses"), "word")
            .limit(min_words - len(words))
        )
        words = pa.concat_tables([words, extra_words.toArrow()])
    return words.sort_by([("uses", "descending"), ("word", "ascending")])


def _run_training_round(
    texts: DataFrame,
    symbol_words: list[bytes],
    mass: np.ndarray,
    initial_params: np.ndarray,
    options: ModelOptions,
    step: tuple,
) -> np.ndarray:
    """Train on each partition independently, then average the parameters weighted by token count."""

    def train_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        network = LogBilinear(
            mass / mass.sum(), options.context, options.dimension, initial_params
        )
        rng = np.random.default_rng(
            [options.seed, *step, TaskContext.get().partitionId()]
        )
        top_words = pa.array(symbol_words, pa.binary())
        n_tokens = 0
        for chunk in chunks(batches, "text"):
            words, offsets = _split_words(chunk["text"])
            contexts, targets = _build_examples(
                words, offsets, _lookup_ranks(words, top_words), options
            )
            network.learn(
                contexts, targets, options.noise_samples, options.learning_rate, rng
            )
            n_tokens += len(targets)
        if n_tokens:
            columns = [
                np.arange(len(initial_params)),
                network.parameters,
                np.full(len(initial_params), n_tokens),
            ]
            yield pa.record_batch(columns, ["index", "value", "tokens"])

    partition_params = texts.mapInArrow(
        train_partition, "index bigint, value float, tokens bigint"
    )
    weighted_average = F.expr(
        "float(sum(double(value) * tokens) / sum(tokens)) as value"
    )
    averaged_params = partition_params.groupBy("index").agg(weighted_average).toArrow()
    return (
        averaged_params.sort_by("index")["value"].to_numpy()
        if len(averaged_params)
        else initial_params
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on whitespace and return a flat array of lowercased words with each text's offset into it."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = tokens.values.view(pa.binary())
    offsets = tokens.offsets.to_numpy()
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets.astype(np.int64)
    return words.filter(is_word), offsets - np.searchsorted(
        np.flatnonzero(~is_word), offsets
    )


def _lookup_ranks(words: pa.Array, top_words: pa.Array) -> np.ndarray:
    """Return each word's index in ``top_words``, or -1 if it is not found."""
    return pc.index_in(words, top_words).fill_null(-1).to_numpy()


def _suffix_classes(words: pa.Array) -> np.ndarray:
    """Hash words into classes by their last two bytes, a strong signal of language, grammar and punctuation."""
    data, offsets = get_bytes_and_offsets(words)
    last_byte = data[offsets[1:] - 1]
    prev_byte = data[np.maximum(offsets[1:] - 2, offsets[:-1])]
    return (prev_byte.astype(np.int32) * 31 + last_byte) % SUFFIX_CLASSES


def _build_examples(
    words: pa.Array, offsets: np.ndarray, ranks: np.ndarray, options: ModelOptions
) -> tuple[np.ndarray, np.ndarray]:
    """Return the context and target symbol for every token, including end tokens.

    Contexts at the start of a text are padded with end tokens.
    """
    symbols = np.where(
        (ranks >= 0) & (ranks < options.symbol_words),
        _FIRST_WORD_ID + ranks,
        _suffix_classes(words),
    )
    targets = np.insert(symbols, offsets[1:], END_TOKEN_ID)
    contexts = [np.roll(targets, 1)]
    while len(contexts) < options.context:
        contexts.append(
            np.where(
                contexts[-1] == END_TOKEN_ID,
                END_TOKEN_ID,
                np.roll(targets, len(contexts) + 1),
            )
        )
    return np.stack(contexts, axis=1), targets
