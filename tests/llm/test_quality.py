"""Test text statistics and boilerplate detection against Python references and known examples."""

import random
import re
from collections import Counter

from rxledger.llm import boilerplate, queries
from rxledger.llm.corpus import read
from rxledger.llm.text_statistics import compute_text_statistics
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_corpus_df,
    generate_text,
    table,
    split_words,
)
from tests.support import collect_sorted_rows

PAGE_SCHEMA = "doc_id long, text string, source string"


def reference_statistics(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + offset
        for n, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_quality_filter(pages):
    def iter_keyed_lines(text):
        trimmed = filter(
            None, (line.strip(" \t\n\v\f\r") for line in (text or "").split("\n"))
        )
        for line in trimmed:
            yield re.sub(
                "[0-9]+", "0", "".join(filter(str.isalnum, line.lower()))
            ) or line, line

    docs_per_host = Counter(host for _, _, host in pages)
    doc_frequency = Counter(
        (host, line_key)
        for _, text, host in pages
        for line_key in dict(iter_keyed_lines(text))
    )
    boilerplate_keys = {
        key
        for key, n in doc_frequency.items()
        if n > 20 or (n >= 4 and n > 0.1 * docs_per_host[key[0]])
    }
    passes_filter = {}
    for doc_id, text, host in pages:
        total_chars = sum(len(line) for _, line in iter_keyed_lines(text))
        retained_chars = sum(
            len(line)
            for line_key, line in iter_keyed_lines(text)
            if (host, line_key) not in boilerplate_keys
        )
        num_words, *_, num_repeated = reference_statistics(text)
        passes_filter[doc_id] = (
            num_words >= 20
            and 100 * num_repeated <= 30 * num_words
            and 2 * retained_chars >= total_chars
        )
    return passes_filter


def test_statistics_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n % 10, 60, 2) for n in range(20))]
    expected = [(n, *reference_statistics(text)) for n, text in enumerate(texts)]
    assert (
        collect_sorted_rows(compute_text_statistics(make_corpus_df(spark, texts)))
        == expected
    )


def test_strips_frequent_lines_per_host_and_drops_mostly_boilerplate_pages(spark):
    body = [generate_text(n, 10) for n in range(9)]
    pages = [
        (0, f"Page 1 of 12 | Home\n{body[0]}\n\n{body[1]}", "a"),
        (1, f"{body[2]}\npage 27 of 120 - HOME\r", "a"),
        (2, "PAGE 3 OF 4: home\nhello", "a"),
        (3, f"Page 1 of 12 | Home\n{body[3]}", "b"),
        (4, f"twice\ntwice\ntwice\n{body[4]}", "a"),
        (5, f"twice\n{body[5]}", "a"),
        (6, None, "a"),
        *((n + 1, f"footer\n{body[n]}", None) for n in (6, 7, 8)),
    ]
    thresholds = boilerplate.BoilerplateThresholds(max_documents=2, max_share=1)
    stripped_df = boilerplate.strip_boilerplate(
        table(spark, PAGE_SCHEMA, pages), limits=thresholds
    )
    assert collect_by_doc_id(stripped_df, "text") == {
        0: f"{body[0]}\n\n{body[1]}",
        1: body[2],
        **{n: pages[n][1] for n in (3, 4, 5)},
        **{n + 1: body[n] for n in (6, 7, 8)},
    }


def test_small_hosts_use_relative_frequency_threshold(spark):
    def make_page(doc_id, host):
        return (
            doc_id,
            f"{'menu' if doc_id % 100 < 4 else ''}\n{generate_text(doc_id, 10)}",
            host,
        )

    pages = [
        *(make_page(n, "small") for n in range(10)),
        *(make_page(100 + n, "large") for n in range(60)),
    ]
    removed = collect_by_doc_id(
        boilerplate.detect_boilerplate(table(spark, PAGE_SCHEMA, pages)),
        "removed_lines",
    )
    assert {n: lines for n, lines in removed.items() if lines} == dict.fromkeys(
        range(4), [0]
    )


def test_distinct_symbol_only_lines_are_counted_separately(spark):
    symbol_lines = ["}", "---", "😀", "$$ + $$", "* * *", " * * *\r", "* * *"]
    pages = [
        (n, f"{line}\n{generate_text(n, 10)}", "a")
        for n, line in enumerate(symbol_lines)
    ]
    thresholds = boilerplate.BoilerplateThresholds(max_documents=2, max_share=1)
    result_df = boilerplate.detect_boilerplate(
        table(spark, PAGE_SCHEMA, pages), limits=thresholds
    )
    assert collect_by_doc_id(result_df, "removed_lines") == {
        n: [0] * (n > 3) for n in range(7)
    }


def test_quality_filter_matches_reference_on_boilerplate_heavy_pages(spark, tmp_path):
    rng = random.Random(0)
    shared_lines = [generate_text(f"menu {n}", 9) for n in range(12)]

    def generate_line(seed):
        recurring = f"{rng.choices(shared_lines, range(12))[0]} {rng.randrange(99)}"
        return rng.choice(
            [recurring, f" {recurring.upper()}!", generate_text(seed, 9), "", "--"]
        )

    hosts = ["large"] * 150 + ["small"] * 25 + [None] * 25
    pages = [
        (n, "\n".join(generate_line((n, m)) for m in range(7)), host)
        for n, host in enumerate(hosts)
    ]
    table(spark, PAGE_SCHEMA, pages).write.parquet(f"{tmp_path}/documents.parquet")
    rows = queries.quality_verdicts(spark, str(tmp_path)).collect()
    assert {row.doc_id: row.kept for row in rows} == reference_quality_filter(pages)
    outcome_counts = Counter(row.kept for row in rows if not row.base_failed)
    assert min(outcome_counts[True], outcome_counts[False]) > 20


def test_quality_filter_keeps_typical_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = collect_by_doc_id(read(spark, data_dir, "documents"), "text")
    rows = queries.quality_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: reference_statistics(text) for doc_id, text in texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 20 or row.n_repeat_words > 0.3 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in rows) > 0.97 * sum(
        not row.base_failed for row in rows
    )
