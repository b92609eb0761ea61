"""The pipeline over invented documents: junk and copies go, personal data is blanked, the rest is packed."""

import os
import random

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from logloom.llm.packing import tokenizer_file


def test_what_reaches_the_sequences(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    rng = random.Random(0)

    def words(n):
        return ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(3, 9))) for _ in range(n)]

    good = {i: " ".join(words(rng.randrange(80, 3000))) for i in range(300)}
    good[7] += " write to someone@mail.test today"
    near = words(3000)
    near[1500] = "changed"
    good[300] = " ".join(near)
    near[1500] = "other"
    rows = [(i, text, "en", "s", len(text)) for i, text in good.items()]
    rows += [(1000, good[5].replace(" ", "  "), "en", "s", 1), (1001, " ".join(near), "en", "s", 1),
             (1002, "too short", "en", "s", 9), (1003, None, None, None, None),
             (1004, " ### ".join(words(200)), "en", "s", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(f"{tmp_path}/documents.parquet")

    columns, stage_docs = docs.columns, docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, str(tmp_path))
        assert stage_docs.columns == columns

    pieces = {}
    for r in corpus_pipeline.run(spark, str(tmp_path)).collect():
        pieces.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    # Of equal texts the longer one stays, so 1000 stands for 5.
    assert set(pieces) == set(good) - {5} | {1000}
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = list(memoryview(b"".join(piece for _, piece in sorted(pieces[7]))).cast("I"))
    assert tokenizer.decode(ids[:-1]) == good[7].replace("someone@mail.test", "[EMAIL]")


def test_empty_documents(spark, tmp_path):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
