"""Command-line interface for the corpus operators that run outside the cleaning pipeline.

All inputs are Parquet tables. Each command publishes its output atomically and removes its temporary tables.
"""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from studypace.llm.centroids import (
    CentroidClustering,
    quantize_embeddings,
    load_centroids,
)
from studypace.llm.chat import ContextWindow, format_conversations
from studypace.llm.class_model import ClassModel
from studypace.llm.grid_join import embedding_near_duplicates
from studypace.llm.lexical_search import LexicalIndex
from studypace.llm.packing import CONTEXTS, pack_documents
from studypace.llm.pivot_search import PivotIndex, quantize
from studypace.llm.token_ids import ByteLevelEncoder
from studypace.llm.training_feed import TrainingFeed
from studypace.llm.url_filter import classify_urls_by_table
from studypace.session import create_job_session
from studypace.sources.storage import Table
from studypace.sources.workspace import temporary_copies

_LOG = logging.getLogger(__name__)

_CLI_OPTIONS = {
    "documents": {"help": "rows of doc_id and text"},
    "embeddings": {"help": "rows of vec_id and embedding"},
    "conversations": {"help": "rows of conv_id, turn, role and text"},
    "pages": {"help": "rows of page_id and url"},
    "rules": {"help": "rows of kind, verdict, host, path and priority"},
    "items": {"help": "rows of item_id and text to search for"},
    "queries": {"help": "rows of vec_id and embedding to search for"},
    "training": {"help": "the documents that the model learns from"},
    "output": {"help": "the folder in which the result is published"},
    "index": {"help": "the output of the index command"},
    "delivery": {
        "help": "names these documents in the index; using a name again replaces them"
    },
    "top": {"type": int, "help": "how many hits each search gets"},
    "threshold": {
        "type": float,
        "help": "the cosine from which two vectors are near copies",
    },
    "dimensions": {
        "type": int,
        "help": "the number of components; other vectors are left out",
    },
    "clusters": {
        "type": int,
        "help": "how many clusters to form, unless --start is given",
    },
    "start": {
        "help": "an earlier output of this command, whose centroids to begin with"
    },
    "rounds": {
        "type": int,
        "help": "how often the centroids move at most; 0 only assigns the vectors",
    },
    "vocabulary": {"help": "the JSON file of a byte-level BPE tokenizer"},
    "end_id": {
        "type": int,
        "help": "the token that ends a document and pads a sequence",
    },
    "contexts": {
        "type": int,
        "nargs": "+",
        "help": "the lengths that a sequence may have",
    },
    "workers": {"type": int, "help": "how many workers share a training step"},
    "worker_tokens": {
        "type": int,
        "help": "how many tokens a worker takes in one step",
    },
    "window_turns": {
        "type": int,
        "help": "the new turns in each part of a long conversation",
    },
    "history": {"type": int, "help": "the earlier turns that such a part repeats"},
    "seed": {"type": int, "help": "decides the draws; equal seeds give equal results"},
}


def _pack(
    spark: SparkSession,
    documents: str,
    vocabulary: str,
    end_id: int,
    output: str,
    contexts: Sequence[int] = CONTEXTS,
    workers: int = 8,
    worker_tokens: int = 2 * max(CONTEXTS),
    seed: int = 0,
) -> None:
    """Pack documents into training sequences, stored by worker and step."""
    encoder = ByteLevelEncoder.from_file(vocabulary)
    feed = TrainingFeed(spark, output)
    sequences = pack_documents(
        spark.read.parquet(documents), encoder, end_id, contexts, seed=seed
    )
    feed.write(sequences, workers, worker_tokens, seed)
    for context_stats in sorted(feed.summary().collect()):
        _LOG.info(
            "Context %d: %d steps, %d sequences, %d tokens, %d of padding, idle share %.3f",
            *context_stats,
        )


def _index(
    spark: SparkSession, documents: str, output: str, delivery: str = "all"
) -> None:
    """Add a batch of documents to a keyword index."""
    LexicalIndex(spark.read.parquet(documents)).save(output, delivery)


def _search(
    spark: SparkSession, index: str, items: str, output: str, top: int = 20
) -> None:
    """Rank the indexed documents for each item."""
    Table(spark, output).write(
        LexicalIndex.load(spark, index).search(spark.read.parquet(items), top)
    )


def _cluster(
    spark: SparkSession,
    embeddings: str,
    dimensions: int,
    output: str,
    clusters: int = 8,
    start: str | None = None,
    rounds: int = 10,
    seed: int = 0,
) -> None:
    """Cluster embeddings and publish the members and centroids tables."""
    vectors = quantize_embeddings(spark.read.parquet(embeddings), dimensions)
    k_or_centroids = (
        clusters if start is None else load_centroids(spark, f"{start}/centroids")
    )
    clustering = CentroidClustering(vectors, k_or_centroids, rounds, seed)
    # Write the centroids last, so an interrupted run that resumes from its own output restarts from the same centroids.
    Table(spark, f"{output}/members").write(clustering.members)
    clustering.save(f"{output}/centroids")


def _deduplicate_embeddings(
    spark: SparkSession, embeddings: str, output: str, threshold: float = 0.95
) -> None:
    """Group near-duplicate embeddings and mark one per group as kept."""
    Table(spark, output).write(
        embedding_near_duplicates(spark.read.parquet(embeddings), threshold)
    )


def _find_neighbours(
    spark: SparkSession, embeddings: str, queries: str, output: str, top: int = 5
) -> None:
    """Find the embeddings with the highest inner product for each query."""
    index_vectors, query_vectors = (
        quantize(spark.read.parquet(path)) for path in (embeddings, queries)
    )
    Table(spark, output).write(PivotIndex(index_vectors).search(query_vectors, top))


def _score_perplexity(
    spark: SparkSession, training: str, documents: str, output: str
) -> None:
    """Score documents with a class-based language model fitted on the training documents."""
    Table(spark, output).write(
        ClassModel(spark.read.parquet(training)).score(spark.read.parquet(documents))
    )


def _format_chat(
    spark: SparkSession,
    conversations: str,
    output: str,
    window_turns: int = ContextWindow.turns,
    history: int = ContextWindow.history,
) -> None:
    """Format conversations as training samples with loss mask spans."""
    window = ContextWindow(window_turns, history)
    Table(spark, output).write(
        format_conversations(spark.read.parquet(conversations), window=window)
    )


def _filter_urls(spark: SparkSession, pages: str, rules: str, output: str) -> None:
    """Allow or block each page using a table of site rules and globs."""
    Table(spark, output).write(
        classify_urls_by_table(spark.read.parquet(pages), spark.read.parquet(rules))
    )


_COMMANDS = {
    "pack": _pack,
    "index": _index,
    "search": _search,
    "cluster": _cluster,
    "near-vectors": _deduplicate_embeddings,
    "neighbours": _find_neighbours,
    "perplexity": _score_perplexity,
    "chat": _format_chat,
    "urls": _filter_urls,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("studypace").setLevel(logging.INFO)
    spark = spark or create_job_session()
    with temporary_copies(spark):
        _COMMANDS[options.pop("command")](spark, **options)


def _build_parser() -> argparse.ArgumentParser:
    """Build each subcommand's options from its function signature. Parameters without a default are required."""
    parser = argparse.ArgumentParser(
        prog="python -m studypace.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **kwargs,
                **_CLI_OPTIONS[parameter.name],
            )
    return parser
