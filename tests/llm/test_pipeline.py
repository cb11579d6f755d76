"""The corpus pipeline over odd rows: nulls, repeated rows, empty texts."""

import corpus_pipeline
from stratus.llm.tables import read_corpus_table


def test_all_stages_run_on_odd_rows(spark, odd_dir):
    docs = read_corpus_table(spark, odd_dir, "documents")
    tokens = corpus_pipeline.run(spark, odd_dir).collect()
    assert 0 < len(tokens) and {r["doc_id"] for r in tokens} <= {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert all(r["n_tokens"] == len(r["tokens"]) and r["tokens"][-1] == 2 for r in tokens)
    starts = sorted((r["start"], r["n_tokens"]) for r in tokens)
    assert all(a + n == b for (a, n), (b, _) in zip(starts, starts[1:])) and starts[0][0] == 0
