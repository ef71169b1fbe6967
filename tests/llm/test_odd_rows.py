"""Every operator on an empty table, and on nulls, empty texts, copies and extra columns."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pricebook.llm.fingerprints import sketch
from pricebook.llm.licenses import find_licenses
from pricebook.llm.mixing import mix_sources
from pricebook.llm.packing import pack_documents
from pricebook.llm.quality import reject_outliers
from pricebook.llm.repeated_passages import remove_repeated_passages
from pricebook.llm.similar_texts import similar_texts
from pricebook.llm.token_files import read_token_files, write_token_files
from pricebook.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size int, path string, toxic int"
LONG = " ".join(f"word{i}" for i in range(60))
# Made up: the last three columns clash with names that the operators use.
ROWS = [(1, None, None, None, None, 1, "a", None), (2, "", "en", "s", 0, 1, "a", 0), (3, LONG, "en", "s", 1, 1, "a", 1),
        (4, LONG, "en", "s", 1, 1, "a", 0), (5, LONG + " end", None, "s", 1, 1, "a", 0), (6, "!!", "en", None, 2, 1, "a", 0)]


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_files(docs, scratch):
    write_token_files(docs, os.path.join(scratch, "ids"), tokenizer(), 2)
    return read_token_files(docs.sparkSession, os.path.join(scratch, "ids"))


OPERATORS = {
    "similar": lambda d, s: similar_texts(d),
    "passages": lambda d, s: remove_repeated_passages(d),
    "licences": lambda d, s: find_licenses(d),
    "mixing": lambda d, s: mix_sources(d),
    "packing": lambda d, s: pack_documents(d, tokenizer(), 2, 4096),
    "quality": lambda d, s: reject_outliers(d),
    "fingerprints": lambda d, s: d.select("doc_id", sketch(F.col("text"))),
    "toxicity": lambda d, s: score_toxicity(d, fit_toxicity(d, d)),
    "token files": token_files,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_and_no_rows(spark, scratch_dir, name):
    odd = spark.createDataFrame(ROWS, SCHEMA)
    assert sorted(r.doc_id for r in OPERATORS[name](odd, scratch_dir).collect()) == [1, 2, 3, 4, 5, 6]
    assert OPERATORS[name](odd.where("doc_id < 0"), os.path.join(scratch_dir, "none")).collect() == []


def test_copies_and_near_copies(spark):
    rows = {r.doc_id: r for r in similar_texts(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert [(rows[i].class_id, rows[i].n_links) for i in range(1, 7)] == [(1, 0), (2, 0), (3, 2), (3, 2), (3, 2), (6, 0)]
    left = {r.doc_id: r.text for r in remove_repeated_passages(spark.createDataFrame(ROWS, SCHEMA)).collect()}
    assert [left[i] for i in range(1, 7)] == ["", "", LONG, "", " end", "!!"]
