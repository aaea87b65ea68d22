"""Ids beyond the precision of a double stay exact beside null ids."""

import uuid

from wardflow.llm import packing, pieces, simhash, token_store
from wardflow.llm.tokens import read_vocabulary


def test_large_ids_beside_null_ids(docs, spark, tmp_path):
    table = docs(["one two three", "four five six"], ids=[9007199254740993, None]).coalesce(1)
    vocabulary = read_vocabulary()
    stored = token_store.write_store(table, f"{tmp_path}/{uuid.uuid4().hex}", vocabulary)
    for found in (packing.pack(table, vocabulary), simhash.groups(table), pieces.encode(table, *pieces.read_pieces()),
                  token_store.read_store(spark, stored)):
        assert {r["doc_id"] for r in found.select("doc_id").collect()} == {9007199254740993, None}
