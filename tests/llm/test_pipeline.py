import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.builders import make_dataframe
from tests.llm.corpus import random_text, with_conflicting_columns
from tractweave.execution import stage
from tractweave.llm import jobs
from tractweave.llm.word_cache import tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Dummy value for testing, not a real credential.
SECRET_TOKEN = "9be04c7d21f8a6533e0b7c4d9a1f62e85d3c70ab"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(15)
    texts = {doc_id: random_text(rng, 70) for doc_id in range(200)}
    texts |= {
        doc_id: random_text(rng, 70).replace(" ", "### ") for doc_id in range(200, 240)
    }
    passage = "\n".join(random_text(rng, 9) for _ in range(20))
    texts |= {
        300: None,
        301: "",
        302: passage,
        303: passage,
        304: f"{random_text(rng, 90)}\n{passage}",
    }
    texts |= {
        305: texts[5] + " more",
        306: f'{random_text(rng, 70)} token = "{SECRET_TOKEN}"',
        None: random_text(rng, 40_000),
    }
    rows = [
        (doc_id, text, None, None, text and len(text) or 0)
        for doc_id, text in [*texts.items(), (6, texts[6])]
    ]
    data_dir = tmp_path_factory.mktemp("corpus")
    docs = with_conflicting_columns(
        make_dataframe(spark, rows, DOCUMENTS_SCHEMA),
        "kept others row doc n_secrets n_removed_lines",
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    labels = make_dataframe(
        spark,
        [(doc_id, int(doc_id < 200)) for doc_id in range(235)],
        "doc_id long, quality int",
    )
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_transforms_documents_and_preserves_schema(spark, corpus):
    docs = original_docs = jobs.read_table(spark, corpus, "documents")
    dropped_ids = []
    for name, transform in corpus_pipeline.STAGES[:-1]:
        previous_docs, docs = docs, stage(transform(spark, docs, corpus), name)
        assert docs.dtypes == original_docs.dtypes
        dropped_ids.append(
            Counter(row.doc_id for row in previous_docs.collect())
            - Counter(row.doc_id for row in docs.collect())
        )
    assert [sorted(ids.elements()) for ids in dropped_ids] == [
        [*range(200, 240), 300, 301],
        [303],
        [6, 305],
        [],
    ]

    original_texts, final_texts = (
        {row.doc_id: row.text for row in df.collect()} for df in (original_docs, docs)
    )
    assert {
        doc_id for doc_id, text in final_texts.items() if text != original_texts[doc_id]
    } == {304, 306}
    assert final_texts[304].count("\n") < 6 and SECRET_TOKEN not in final_texts[306]
    assert all(
        row.n_chars == len(row.text) and row.kept == row.n_secrets == "clutter"
        for row in docs.collect()
    )

    tokenizer = Tokenizer.from_file(str(tokenizer_path(jobs.BYTE_BPE_FILE)))
    token_ids_by_doc = {}
    for piece in corpus_pipeline.run(spark, corpus).orderBy("start").collect():
        token_ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, "<u4").tolist()
        )
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == final_texts


def test_each_stage_handles_empty_input(spark, corpus):
    for _, transform in corpus_pipeline.STAGES:
        assert (
            transform(
                spark, make_dataframe(spark, [], DOCUMENTS_SCHEMA), corpus
            ).collect()
            == []
        )
