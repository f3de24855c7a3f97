"""The stages from documents to training sequences, alone and together. All texts are made up."""

from __future__ import annotations

import os
import random
import tempfile

import pytest

import corpus_pipeline
from plantpulse.llm.secrets import MASK
from plantpulse.session import stage_table

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [f"{a}{b}" for a in ("ber", "tal", "mor", "sin", "kep", "dul") for b in ("an", "ist", "om", "ure", "el", "ix")]
# Invented insults that only toxic texts hold.
INSULTS = ["blorfhead", "snurgface", "grimpwit"]


def _clean(rng, words=60):
    return " ".join(rng.choices(WORDS, k=words))


def _corpus():
    """Clean documents, near copies of some, toxic ones, one with a password, and odd rows."""
    rng = random.Random(6)
    clean = [_clean(rng) for _ in range(150)]
    copies = [text + " and more" for text in clean[:10]]
    toxic = [f"{_clean(rng, 12)} you {rng.choice(INSULTS)} {_clean(rng, 8)} {rng.choice(INSULTS)}" for _ in range(60)]
    secret = [_clean(rng) + " password=hunter22xyz"]
    texts = clean + copies + toxic + secret
    docs = [(i, text, "en", f"s{i % 4}" if i % 9 else None, len(text)) for i, text in enumerate(texts)]
    labels = [(i, 1, int(len(clean) + len(copies) <= i < len(clean) + len(copies) + len(toxic))) for i in range(len(texts))]
    odd = [(1000, None, None, None, None), (1001, "", "en", "s1", 0), (None, clean[0], "en", "s1", 1), (1002, None, "en", "s1", None)]
    return docs, odd, labels, len(clean), len(copies), len(toxic)


@pytest.fixture(scope="module")
def corpus(spark):
    docs, odd, labels, clean, copies, toxic = _corpus()
    folder = tempfile.mkdtemp(prefix="corpus-test-")
    spark.createDataFrame(docs + odd + docs[20:22], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), clean, copies, toxic


def _ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda i: (i is None, i))


def test_toxic_documents_go_and_all_others_stay(spark, corpus):
    folder, docs, clean, copies, toxic = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    ids, gone = _ids(kept), set(range(clean + copies, clean + copies + toxic))
    assert ids == [i for i in _ids(docs) if i not in gone]


def test_one_of_each_group_of_copies_stays(spark, corpus):
    folder, docs, clean, copies, _ = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns
    want = {i for i in _ids(docs) if i is not None} - set(range(clean, clean + copies))
    assert _ids(kept) == [*sorted(want), None]


def test_rows_that_share_an_id_but_not_the_text_stay(spark, corpus):
    rng = random.Random(2)
    rows = [(7, _clean(rng), "en", "a", 1), (7, _clean(rng), "en", "a", 1), (8, "x y", "en", "a", 1), (8, "x y", "en", "a", 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, COLUMNS), corpus[0])
    assert _ids(kept) == [7, 7, 8]


def test_secrets_are_masked_and_nothing_else_changes(spark, corpus):
    folder, docs, *_ = corpus
    before = {(r.doc_id, r.text) for r in docs.collect()}
    after = {(r.doc_id, r.text): r.n_chars for r in corpus_pipeline.remove_secrets(spark, docs, folder).collect()}
    changed = [text for i, text in after.keys() - before]
    assert len(changed) == 1 and changed[0].endswith(MASK) and "hunter22" not in changed[0]
    assert all(n == (None if text is None else len(text)) for (_, text), n in after.items())


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_empty_tables(spark, corpus, stage):
    if stage[0] == "packing" and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    assert stage[1](spark, spark.createDataFrame([], COLUMNS), corpus[0]).count() == 0


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_no_clean_document_is_lost(spark, corpus):
    folder, docs, clean, copies, toxic = corpus
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage_table(stage(spark, kept, folder), "kept")
    secret = clean + copies + toxic
    assert _ids(kept) == [*range(clean), secret, 1000, 1001, 1002, None]
    packed = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert packed == {r.doc_id for r in corpus_pipeline.mix_sources(spark, kept, folder).collect()}
