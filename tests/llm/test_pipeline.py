"""All stages from raw documents to packed sequences, on a table in one language."""

import random

import corpus_pipeline
from wardflow.llm.tokens import encoder, read_vocabulary


def test_stages_keep_clean_documents_once(spark, tmp_path):
    draw = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]
    prose = lambda: " ".join(draw.choice(words) for _ in range(60))
    # Made up for the test: insults, short texts, copies and an address.
    texts = [prose() + (" you idiot scum you idiot" if i % 4 == 0 else "") for i in range(400)]
    clean = {i for i in range(400) if i % 4}
    texts += [texts[1], texts[1], "too short", "", None, prose() + " write to jane.roe@example.org"]
    rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p["doc_id"] for p in pieces} == clean | {405}
    hidden = sum(p["length"] for p in pieces if p["doc_id"] == 405)
    assert hidden < 1 + len(encoder(read_vocabulary()).encode([texts[405]])[0])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:  # empty tables stay empty
        assert stage(spark, docs, str(tmp_path)).count() == 0
