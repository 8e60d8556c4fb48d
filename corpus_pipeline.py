"""Corpus preprocessing pipeline: quality filtering, near-duplicate removal, PII masking, source mixing, tokenization.

Each stage takes ``(spark, docs, sf_dir)`` and is fitted only on its input documents. ``sf_dir`` is the directory
containing ``documents.parquet`` and ``labels.parquet``. Every stage except the last preserves its input columns,
including any extra ones. All stages accept empty input, and none truncates long texts.
"""

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from studypace.llm.bpe import encode_documents
from studypace.llm.jaccard_join import drop_near_duplicates
from studypace.llm.mixing import cyclic_weights, mix_documents
from studypace.llm.personal_data import bootstrap, mask_personal_data
from studypace.llm.quality import QualityClassifier
from studypace.llm.queries import MIX_RECIPE, SOURCE_WEIGHTS, load_word_tokenizer
from studypace.llm.tables import load_corpus_table
from studypace.session import create_job_session
from studypace.sources.storage import Table
from studypace.sources.workspace import IterationState, temporary_copies

_LOG = logging.getLogger(__name__)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and those rejected by the co-trained classifier. Duplicate rows get the same result."""
    return QualityClassifier(
        docs, load_corpus_table(spark, sf_dir, "labels")
    ).keep_good()


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles, keeping the smallest id per group.

    Null or blank texts never match other documents and are kept. Exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, width=5, percent=80)


def mask_identifiers(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type. Keeps all rows; those with no PII or a null text are unchanged."""
    return mask_personal_data(docs, bootstrap(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source, including null, is close to its target share.

    Null and blank texts are dropped. A very long text is kept whole or dropped, whichever is closer to the target.
    """
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX_RECIPE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_tokens`` and packed ``token_ids`` for each row. Null or blank texts yield no tokens."""
    return encode_documents(docs, load_word_tokenizer())


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("personal_data", mask_identifiers),
    ("source_mix", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each result in the shared directory for the next stage to read.

    Once a stage's output is written, its temporary tables and the previous stage's output are deleted.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    state = IterationState("corpus")
    for _, stage in STAGES:
        with temporary_copies(spark):
            docs = state.replace(stage(spark, docs, sf_dir))
    return docs


def publish(
    spark: SparkSession, sf_dir: str, output: str, rebuild: bool = False
) -> DataFrame:
    """Like :func:`run`, but persist each result in ``output`` as a table part named after its stage.

    Completed stages are skipped, so a restart resumes where the last run stopped. Input changes are not detected; use
    ``rebuild`` to recompute everything. A stored result is reused only if it is newer than the previous stage's, so a
    normal restart also completes an interrupted rebuild.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    reusable_parts = [] if rebuild else list(Table(spark, output).parts())
    for name, stage in STAGES:
        table = Table(spark, output)
        if name in reusable_parts:
            docs = table.read(name)
            reusable_parts = reusable_parts[reusable_parts.index(name) + 1 :]
        else:
            with temporary_copies(spark):
                docs, reusable_parts = table.write(stage(spark, docs, sf_dir), name), []
        _LOG.info("%s leaves %d rows in %s", name, docs.count(), table.parts()[name])
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into token ids for training."
    )
    parser.add_argument(
        "--data-dir",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the result of each stage"
    )
    parser.add_argument(
        "--rebuild",
        action="store_true",
        help="run the stages again that are already stored",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    _LOG.setLevel(logging.INFO)
    publish(create_job_session(), args.data_dir, args.output, args.rebuild)


if __name__ == "__main__":
    main()
