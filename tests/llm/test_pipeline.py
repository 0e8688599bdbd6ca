import os

import numpy as np

import corpus_pipeline
from martforge.llm import bpe
from tests.llm.helpers import documents


def test_each_decision_takes_effect(spark, tmp_path):
    # made-up documents, contact data included
    passage = "one two three four five six seven eight nine ten eleven"
    story = " ".join(f"word{i}" for i in range(60))
    texts = {1: story, 2: story.upper(), 3: f"so {passage} it ends", 4: "write to ann@example.com today please",
             5: "12 34", 6: None, 7: ""}
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    documents(spark, texts, "en").write.parquet(f"{tmp_path}/documents.parquet")
    codec = bpe.Codec(bpe.read_vocabulary())
    rows = {r.doc_id: codec.decode(bytes(r.token_ids)) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert rows == {1: story, 4: "write to <email> today please"}


def test_stored_documents(spark):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = corpus_pipeline.run(spark, source).collect()
    assert 100 < len(rows) < 200 and all(len(np.frombuffer(r.token_ids, "<u4")) == r.n_tokens > 0 for r in rows)
