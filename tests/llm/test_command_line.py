from __future__ import annotations

from tokenizers import Tokenizer

from stationflow.llm.__main__ import main
from stationflow.llm.encoding import tokenizer_file
from stationflow.llm.token_store import TokenStore
from tests.llm.support import collect_by_id, write_corpus

DOCUMENTS = [{"doc_id": 1, "text": "one two three"}, {"doc_id": 2}]


def test_job_writes_result_and_token_store(spark, tmp_path):
    data_dir = write_corpus(tmp_path, documents=DOCUMENTS)
    store_dir = f"{tmp_path}/store"
    output_dir = f"{tmp_path}/result"
    main(
        [
            "token-shards",
            "--data",
            data_dir,
            "--store-dir",
            store_dir,
            "--output",
            output_dir,
        ]
    )
    assert collect_by_id(spark.read.parquet(output_dir), "start", "n_tokens") == {
        1: (0, 4),
        2: (4, 1),
    }
    ids = TokenStore.open(store_dir)[1].tolist()
    assert Tokenizer.from_file(tokenizer_file()).decode(ids[:-1]) == "one two three"


def test_job_without_output_path_prints_result(spark, tmp_path, capsys):
    main(["token-counts", "--data", write_corpus(tmp_path, documents=DOCUMENTS)])
    assert "over_limit" in capsys.readouterr().out
