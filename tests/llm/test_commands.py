import subprocess
import sys

import pyarrow.parquet as pq
from pyspark import cloudpickle

from tests.building import frame
from tickframe import cli
from tickframe.llm import (
    cross_polytope,
    html_tokens,
    lexicon,
    license_markup,
    minhash,
    simhash,
    token_encoding,
)
from tickframe.llm.__main__ import COMMANDS


def test_command_parses_options_and_saves_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda conf: spark)
    pages_df = frame(
        spark,
        [(1, "http://bad.example/a"), (2, "http://good.example/")],
        "page_id long, url string",
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    pages_df.where("page_id = 1").write.parquet(str(tmp_path / "blocked"))
    arguments = [
        "url_verdicts",
        tmp_path,
        "--blocklist",
        tmp_path / "blocked",
        "--save",
        tmp_path / "out",
    ]
    cli.main(list(map(str, arguments)), {query.__name__: query for query in COMMANDS})
    assert pq.read_table(tmp_path / "out").sort_by("page_id")[
        "verdict"
    ].to_pylist() == ["block", "allow"]


def test_executor_code_unpickles_without_package_installed(tmp_path):
    executor_objects = (
        cross_polytope.CrossPolytopeHash,
        html_tokens.read_page,
        lexicon.LexiconAutomaton,
        license_markup.TemplateAutomaton,
        minhash.Similarity(),
        simhash.shingle_hashes,
        token_encoding.WordEncoder,
    )
    loader_script = "import pickle, sys; sys.modules['tickframe'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", loader_script],
        input=cloudpickle.dumps(executor_objects),
        cwd=tmp_path,
        check=True,
    )
