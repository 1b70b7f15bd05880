"""Tests for line frequencies, text statistics and filter verdicts against a pure-Python reference implementation."""

import re
from collections import Counter

import regex

from tests.llm.corpora import (
    collect_by_id,
    make_document,
    create_documents_df,
    generate_text,
    collect_rows,
    with_conflicting_columns,
)
from tidevault.llm.line_rules import apply_line_rules, line_rule_verdicts

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def normalise_line(line):
    return re.sub(
        "[0-9]+", "0", " ".join(regex.findall(r"[\p{L}\p{N}]+", line.lower()))
    )


def expected_verdicts(rows):
    docs_per_host = Counter(row["source"] for row in rows)
    line_doc_freq = Counter()
    for row in rows:
        line_doc_freq.update(
            {
                (row["source"], normalise_line(line))
                for line in (row["text"] or "").split("\n")
            }
        )
    for row in rows:
        text, max_doc_freq = row["text"] or "", min(
            20, max(2, 0.05 * docs_per_host[row["source"]])
        )
        words, lines = WORD_PATTERN.findall(text), [
            line for line in text.split("\n") if WORD_PATTERN.search(line)
        ]
        trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
        trigram_counts = Counter(trigrams)
        n_repeat_words = sum(
            any(trigram_counts[t] > 1 for t in trigrams[max(i - 2, 0) : i + 1])
            for i in range(len(words))
        )
        removed_lines = [
            line
            for line in lines
            if normalise_line(line)
            and line_doc_freq[row["source"], normalise_line(line)] > max_doc_freq
        ]
        n_removed_words = len(WORD_PATTERN.findall(" ".join(removed_lines)))
        base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
        yield {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "word_chars": sum(map(len, words)),
            "n_symbols": sum(map(text.count, "#*$%&|<>")),
            "n_dup_lines": sum(line in lines[:i] for i, line in enumerate(lines)),
            "n_repeat_words": n_repeat_words,
            "base_failed": base_failed,
            "kept": not base_failed and 2 * n_removed_words <= len(words),
            "n_removed_lines": len(removed_lines),
            "n_removed_words": n_removed_words,
        }


def test_verdicts_match_reference(spark, corpus):
    assert collect_by_id(line_rule_verdicts(spark, corpus.folder)) == {
        r["doc_id"]: r for r in expected_verdicts(corpus.rows)
    }


def test_removes_boilerplate_per_host_and_rejects_mostly_boilerplate_documents(spark):
    boilerplate = generate_text("notice", 60)
    rows = [
        make_document(
            n, f"Page {n}, HOME!\n{generate_text(n, 80)}\n\n---\n{boilerplate}", "shop"
        )
        for n in range(3)
    ]
    rows += [
        make_document(
            3, f"{boilerplate}\n{generate_text(3, 20)}\npage 77 home", "shop"
        ),
        make_document(4, boilerplate, "blog"),
    ]
    results = collect_by_id(apply_line_rules(create_documents_df(spark, rows)))
    assert [results[n]["clean_text"] for n in (0, 3, 4)] == [
        f"{generate_text(0, 80)}\n\n---",
        generate_text(3, 20),
        boilerplate,
    ]
    assert [results[n]["kept"] for n in range(5)] == [True, True, True, False, True]
    assert not results[3]["base_failed"]


def test_document_frequency_ignores_duplicates_and_counts_null_ids_and_hosts(spark):
    rows = [make_document(1, "menu\nmenu\nmenu")] * 3 + [
        make_document(None, f"menu\n{word}", None) for word in "abc"
    ]
    results = collect_rows(
        apply_line_rules(with_conflicting_columns(create_documents_df(spark, rows)))
    )
    assert sorted(row["clean_text"] for row in results) == [
        "a",
        "b",
        "c",
        *["menu\nmenu\nmenu"] * 3,
    ]
    assert {(row["line"], row["host"], row["kept"]) for row in results} == {
        ("mine", "mine", False)
    }


def test_verdicts_query_does_not_shuffle_text(spark, datasets, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    line_rule_verdicts(session, datasets("sf0.001").folder).explain("formatted")
    exchange_inputs = re.findall(r"Exchange\nInput.*", capsys.readouterr().out)
    assert exchange_inputs and not re.search("text|given", "".join(exchange_inputs))
