"""Test that operators running Python tasks work on executors without this library installed."""

import subprocess
import sys
from pathlib import Path

import studypace

# Only the driver has the library on its path, and it runs in an isolated working directory.
SCRIPT = """
import importlib.util, os, sys
from concurrent.futures import ThreadPoolExecutor

library, data_dir = sys.argv[1:]
os.environ.pop("PYTHONPATH", None)
sys.path.insert(0, library)

from studypace.llm import queries
from studypace.llm.tables import load_corpus_table
from studypace.session import local_session

spark = local_session(4, {"spark.checkpoint.dir": os.getcwd(), "spark.driver.memory": "2g"})
probe = spark.sparkContext.parallelize(["studypace"], 1).map(lambda name: bool(importlib.util.find_spec(name)))
assert probe.collect() == [False], "The workers can import the library"

def chat(spark, data_dir):
    return queries.chat_audit(load_corpus_table(spark, data_dir, "conversations"))

runs = [
    queries.ngram_jaccard_join, queries.language_model_scores, queries.quality_scores, queries.embedding_near_dedup,
    queries.exact_top_k, queries.centroid_clusters, queries.packed_pieces, queries.benchmark_search,
    queries.bpe_round_trip, queries.url_verdicts, chat,
]
with ThreadPoolExecutor(4) as threads:
    assert all(threads.map(lambda query: query(spark.newSession(), data_dir).collect(), runs))
"""


def test_operators_run_without_library_on_executors(small_dir, tmp_path):
    command = [
        sys.executable,
        "-c",
        SCRIPT,
        str(Path(studypace.__file__).parents[1]),
        str(Path(small_dir).resolve()),
    ]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, text=True, timeout=900
    )
    assert result.returncode == 0, result.stderr[-4000:]
