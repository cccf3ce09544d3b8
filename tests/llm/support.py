"""Test corpus builders and pure-Python reference helpers shared by the operator tests."""

import random
import re
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from rxledger.llm.queries import load_word_vocabulary


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, num_words, vocab_size=5000):
    """Generate deterministic text by sampling uniformly from ``vocab_size`` synthetic words."""
    rng = random.Random(str(seed))
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkm")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def table(spark, ddl, rows):
    """Build a DataFrame from tuples via Arrow, so Spark can read it without Python workers."""
    names = [column.split()[0] for column in ddl.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), ddl)


def make_corpus_df(spark, texts):
    """Build a documents DataFrame from a dict keyed by ID, or from a list with IDs starting at 0."""
    rows = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return table(spark, "doc_id long, text string", list(rows))


def make_embeddings_df(spark, vectors):
    """Build an embeddings DataFrame from a dict keyed by ID, or from (ID, vector) pairs."""
    rows = vectors.items() if isinstance(vectors, dict) else vectors
    return table(spark, "vec_id long, embedding array<double>", list(rows))


def collect_by_doc_id(df, column):
    return {row.doc_id: row[column] for row in df.collect()}


@cache
def tokenizer():
    return Tokenizer.from_file(load_word_vocabulary().path)


def token_ids(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids


# Synthetic edge cases: null, empty, whitespace, Unicode, special tokens and repetition.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "ÀÉ İstanbul ΣΑΣ straße 日本語 😀 é ́ no break line\u0085next\x1cfile",
    "it's 1,234.50 -- #tag *bold* <b>&amp;</b> \x00 nul\x00inside <|endoftext|> x<|startoftext|>y",
    "same line\nsame line\r\nsame line\n\n \n \nsame line",
    "x" * 3000 + " " + "x" * 2999 + "y",
    "echo " * 500,
]
