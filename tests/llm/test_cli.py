"""Test that each corpus CLI command reads Parquet tables and publishes its operator's output."""

import os

import pytest
from tokenizers import Tokenizer

from studypace.llm.cli import main
from studypace.llm.training_feed import TrainingFeed
from studypace.sources.storage import Table
from studypace.sources.workspace import Folder, get_checkpoint_dir
from tests.llm.corpora import make_document, write_corpus
from tests.support import create_df, rows_of

TEXTS = ["red fox", "blue whale and blue sea", "green frog", None]
VECTORS = [[1.0, 0.0], [1.0, 0.125], [0.0, 1.0], [0.125, 1.0]]
# Synthetic conversation turns.
TURNS = [(1, 0, "user", "Two and two?"), (1, 1, "assistant", "Four.")]


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=[make_document(*row) for row in enumerate(TEXTS)],
        benchmark=[(7, "Blue whale")],
        embeddings=list(enumerate(VECTORS)),
        pages=[(1, "http://a.test/ok/../private/x"), (2, "http://a.test/ok")],
        conversations=TURNS,
    )


@pytest.fixture
def run(spark, corpus, tmp_path):
    """Provide a CLI runner that expands ``@name`` to a corpus table path and returns the output directory."""

    def run_command(command: str, output_name: str = "out") -> str:
        args = [
            f"{corpus}/{arg[1:]}.parquet" if arg.startswith("@") else arg
            for arg in command.split()
        ]
        main([*args, "--output", f"{tmp_path}/{output_name}"], spark)
        return f"{tmp_path}/{output_name}"

    return run_command


def read_output_rows(spark, path: str, *columns: str) -> list[tuple]:
    return rows_of(Table(spark, path).read(), *columns)


def test_pack(spark, run):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    output_dir = run(
        f"pack --documents @documents --vocabulary {tokenizer_path} --end-id 1 --contexts 32 --workers 2"
    )
    reference = Tokenizer.from_file(tokenizer_path)
    token_count = sum(
        len(reference.encode(text or "", add_special_tokens=False)) + 1
        for text in TEXTS
    )
    assert rows_of(TrainingFeed(spark, output_dir).summary(), "context", "tokens") == [
        (32, token_count)
    ]


def test_index_and_search_clean_up_intermediate_tables(spark, run):
    workspace = Folder(spark, f"{get_checkpoint_dir(spark)}/studypace")
    names_before = workspace.names()
    index_dir = run("index --documents @documents --delivery june", "index")
    output_dir = run(f"search --index {index_dir} --items @benchmark --top 2")
    assert read_output_rows(spark, output_dir, "item_id", "rank", "doc_id") == [
        (7, 1, 1)
    ]
    assert workspace.names() == names_before


def test_cluster_and_assign_to_saved_centroids(spark, run):
    fitted_dir = run(
        "cluster --embeddings @embeddings --dimensions 2 --clusters 2", "fitted"
    )
    assigned_dir = run(
        f"cluster --embeddings @embeddings --dimensions 2 --start {fitted_dir} --rounds 0"
    )
    assert read_output_rows(spark, f"{fitted_dir}/centroids", "centroid", "size") == [
        ([64, 1024], 2),
        ([1024, 64], 2),
    ]
    assert read_output_rows(spark, f"{assigned_dir}/members") == read_output_rows(
        spark, f"{fitted_dir}/members"
    )


def test_near_vectors(spark, run):
    output_dir = run("near-vectors --embeddings @embeddings")
    assert read_output_rows(spark, output_dir, "vec_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 2),
    ]


def test_neighbours(spark, run):
    output_dir = run(
        "neighbours --embeddings @embeddings --queries @embeddings --top 1"
    )
    assert read_output_rows(spark, output_dir, "query_id", "vec_id") == [
        (0, 1),
        (1, 0),
        (2, 3),
        (3, 2),
    ]


def test_perplexity(spark, run):
    output_dir = run("perplexity --training @documents --documents @documents")
    assert read_output_rows(spark, output_dir, "doc_id", "n_tokens") == [
        (0, 3),
        (1, 6),
        (2, 3),
        (3, 1),
    ]


def test_chat(spark, run):
    ((text, turns),) = read_output_rows(
        spark, run("chat --conversations @conversations"), "text", "turns"
    )
    assert [text[turn.text_start : turn.text_end] for turn in turns if turn.loss] == [
        "Four."
    ]


def test_urls(spark, run, tmp_path):
    schema = "kind string, verdict string, host string, path string, priority int"
    create_df(spark, schema, [("glob", "block", "*", "/private/*", 0)]).write.parquet(
        f"{tmp_path}/rules"
    )
    output_dir = run(f"urls --pages @pages --rules {tmp_path}/rules")
    assert read_output_rows(spark, output_dir, "page_id", "verdict") == [
        (1, "block"),
        (2, "allow"),
    ]


def test_reports_missing_required_option(run, capsys):
    with pytest.raises(SystemExit):
        run("cluster --embeddings @embeddings")
    assert "required: --dimensions" in capsys.readouterr().err
