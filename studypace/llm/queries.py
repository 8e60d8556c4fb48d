"""Named ``(spark, data_dir)`` queries that run each operator on a full table and return per-row results."""

import hashlib
import os
from collections.abc import Iterator
from itertools import batched, groupby
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    broadcast,
    col,
    concat_ws,
    crc32,
    inline,
    lit,
    sha2,
    size,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from studypace.llm.bpe import BpeTokenizer, encode_documents
from studypace.llm.centroids import CentroidClustering, quantize_embeddings
from studypace.llm.chat import ContextWindow, DelimitedTemplate, format_conversations
from studypace.llm.class_model import ClassModel
from studypace.llm.grid_join import embedding_near_duplicates
from studypace.llm.jaccard_join import near_duplicate_groups
from studypace.llm.lexical_search import LexicalIndex
from studypace.llm.mixing import Mix, Recipe, cyclic_weights, document_sizes
from studypace.llm.packing import balance_steps, pack_documents
from studypace.llm.personal_data import KINDS, bootstrap, find_personal_data
from studypace.llm.pivot_search import PivotIndex, quantize
from studypace.llm.quality import QualityClassifier
from studypace.llm.tables import load_corpus_table
from studypace.llm.token_ids import ByteLevelEncoder
from studypace.llm.url_filter import SiteRule, classify_urls

SOURCE_WEIGHTS = (5, 2, 1)
MIX_RECIPE = Recipe(share=1.5, max_repeats=2)
SITE_RULES = (
    SiteRule("allow", "org", "/"),
    SiteRule("block", "example.org", "/es/"),
    SiteRule("block", "example.org", "/en/1"),
    SiteRule("allow", "com", "/fr/"),
    SiteRule("block", "com", "/de/"),
)


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's neighbor count at cosine similarity >= 0.95, connected component and ``kept`` flag."""
    return embedding_near_duplicates(
        load_corpus_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document. Return counts and a digest of the rule-based spans, plus a list of all spans.

    Additional detections appear in that list with the kind ``identifier``: ``n_discovered`` spans come from learned
    patterns, and ``n_rescued`` from applying the rules to individual identifiers.
    """

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            kind = when(span["by_rule"], span["kind"]).otherwise("identifier")
            return concat_ws(":", kind, span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    documents = load_corpus_table(spark, data_dir, "documents")
    detections = find_personal_data(documents, bootstrap(documents))
    detections = detections.withColumn(
        "ruled", F.filter("spans", lambda span: span["by_rule"])
    )
    counts = {
        kind: size("ruled") - size(array_remove("ruled.kind", kind)) for kind in KINDS
    }
    return detections.select(
        "doc_id",
        *(count.cast("long").alias(f"n_{kind}") for kind, count in counts.items()),
        sha2(format_spans(col("ruled")), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        "n_discovered",
        "n_rescued",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with the size and target size of its source."""
    sizes = document_sizes(load_corpus_table(spark, data_dir, "documents"))
    allocations = Mix(sizes, cyclic_weights(sizes, SOURCE_WEIGHTS), MIX_RECIPE).takes()
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbors by inner product for each quantized embedding whose ID is divisible by 50."""
    vectors = quantize(load_corpus_table(spark, data_dir, "embeddings"))
    return PivotIndex(vectors).search(vectors.where(col("vec_id") % 50 == 0), k=5)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a class-based language model trained with a 1/7 holdout."""
    documents = load_corpus_table(spark, data_dir, "documents")
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = ClassModel(documents.where(~held_out))
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(documents).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-view and combined quality probabilities, and whether it meets the threshold."""
    documents, labels = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return (
        QualityClassifier(documents, labels)
        .scores()
        .withColumn("kept", col("quality_score") >= 0.5)
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using Jaccard similarity >= 85% on 4-word shingles."""
    return near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"), width=4, percent=85
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token IDs and decoded text."""
    documents = load_corpus_table(spark, data_dir, "documents")
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    encoded = encode_documents(
        documents, load_word_tokenizer(tokenizer_dir), decoded=True
    )
    return encoded.select("doc_id", "n_tokens", *digests)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked using the site rules, falling back to the blocklist globs."""
    return classify_urls(load_corpus_table(spark, data_dir, "pages"), SITE_RULES)


def centroid_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 8 clusters and return its squared distance, inertia and centroid digest."""
    vectors = quantize_embeddings(
        load_corpus_table(spark, data_dir, "embeddings"), dimensions=64, scale=1024
    )
    clustering = CentroidClustering(vectors, clusters=8, rounds=10, seed=3)
    digest = sha2(array_join("centroid", ","), 256).alias("centroid_sha256")
    clusters = clustering.summary().select(
        "cluster", "cluster_inertia", "inertia", digest
    )
    members = clustering.members.join(broadcast(clusters), "cluster")
    return members.select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents for each benchmark item, as candidates for a contamination check."""
    documents, items = (
        load_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return LexicalIndex(documents).search(items, k=20)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token IDs."""
    encoder = ByteLevelEncoder.from_file(
        _vocabulary_path(tokenizer_dir, "byte_bpe_50k.json")
    )
    sequences = pack_documents(
        load_corpus_table(spark, data_dir, "documents"), encoder, end_id=1
    )

    def with_checksum(piece: Column) -> Column:
        ids = col("token_ids").substr(
            (4 * piece["offset"] + 1).cast("int"), (4 * piece["length"]).cast("int")
        )
        return piece.withField("ids_crc32", crc32(ids))

    steps = balance_steps(
        sequences.withColumn("pieces", transform("pieces", with_checksum)).drop(
            "token_ids"
        )
    )
    return steps.select("*", inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "context",
        "step",
        "worker",
    )


def load_word_tokenizer(tokenizer_dir: str | None = None) -> BpeTokenizer:
    """Load the word-level BPE tokenizer. The directory defaults to the ``TOKENIZER_DIR`` environment variable."""
    return BpeTokenizer.from_file(_vocabulary_path(tokenizer_dir, "word_bpe_49k.json"))


def chat_audit(conversations: DataFrame) -> DataFrame:
    """Format conversations, parse the samples back, and return digests of the turns and the text included in the loss.

    Long conversations are split into context windows, and only those need another shuffle. Digests are updated
    incrementally with each sample's new turns, so a long conversation never has to fit in memory.
    """
    template = DelimitedTemplate()
    schema = StructType.fromDDL(
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, "
        "rewrites_history boolean"
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_conversation(conv_id: int | None, samples: Iterator[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        row = {
            "conv_id": conv_id,
            "n_turns": 0,
            "loss_chars": 0,
            "formatted_chars": 0,
            "rewrites_history": False,
        }
        for sample in samples:
            text, loss_spans = sample["text"], [
                span for span in sample["turns"] if span["loss"]
            ]
            turns = template.parse(text[sample["turns"][0]["start"] :])
            loss_text = "".join(
                template.unescape(text[span["text_start"] : span["text_end"]])
                for span in loss_spans
            )
            turns_hash.update(
                "".join(f"{role}\n{content}\n" for role, content in turns).encode()
            )
            loss_hash.update(loss_text.encode())
            row["n_turns"] += len(turns)
            row["loss_chars"] += len(loss_text)
            row["formatted_chars"] += len(text)
            row["rewrites_history"] |= sample["rewrites_history"]
        return row | {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }

    def audit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        samples = (sample for batch in batches for sample in batch.to_pylist())
        audits = (
            audit_conversation(*group)
            for group in groupby(samples, lambda sample: sample["conv_id"])
        )
        for rows in batched(audits, 4096):
            yield pa.RecordBatch.from_pylist(list(rows), arrow_schema)

    df = format_conversations(conversations, template, window=ContextWindow())
    windows = (
        df.where("windowed")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "part", "sample")
    )
    return (
        df.where("NOT windowed")
        .mapInArrow(audit_batches, schema)
        .union(windows.mapInArrow(audit_batches, schema))
    )


def _vocabulary_path(tokenizer_dir: str | None, filename: str) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)
