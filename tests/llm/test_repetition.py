import random
import re
from collections import Counter

from riskspark.llm import queries, queries_sql
from riskspark.llm.repetition import RepetitionRules, evaluate_repetition
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_same_rows, get_physical_plan, run_sql

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def repetition_metrics_by_brute_force(text: str) -> dict:
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    dup_lines = [
        line
        for pos, line in enumerate(lines)
        if WORD_PATTERN.search(line) and line in lines[:pos]
    ]
    metrics = {
        "n_words": len(words),
        "word_chars": len("".join(words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": len(dup_lines),
        "dup_line_chars": len("".join(WORD_PATTERN.findall(" ".join(dup_lines)))),
    }
    for n in range(5, 11):
        ngrams = [tuple(words[pos : pos + n]) for pos in range(len(words) - n + 1)]
        first_pos, counts = {
            ngram: pos for pos, ngram in list(enumerate(ngrams))[::-1]
        }, Counter(ngrams)
        dup_positions = {
            pos + i
            for pos, ngram in enumerate(ngrams)
            if pos > first_pos[ngram]
            for i in range(n)
        }
        metrics[f"dup_{n}gram_chars"] = sum(len(words[pos]) for pos in dup_positions)
        if n == 8:
            repeat_positions = {
                pos + i
                for pos, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for i in range(8)
            }
            metrics["n_repeat_words"] = len(repeat_positions)
    return metrics


def test_metrics_match_brute_force(spark):
    rng = random.Random(1)
    parts = ["a ", "a ", "é# ", "é# ", "a\n", "a\r\n", "\n", "\t"]
    repetitive_rows = [
        (None, "".join(rng.choices(parts, k=rng.randrange(120)))) for _ in range(300)
    ]
    result_df = evaluate_repetition(
        documents(spark, EDGE_CASE_ROWS + repetitive_rows, clashing="kept N_WORDS a.b")
    )
    rows = result_df.collect()
    assert len(rows) == len(
        EDGE_CASE_ROWS + repetitive_rows
    ) and "Exchange" not in get_physical_plan(result_df)
    for row in rows:
        expected = repetition_metrics_by_brute_force(row.text or "")
        assert {name: row[name] for name in expected} == expected
        assert row["a.b"] == "theirs" and not (row.kept and row.base_failed)


def test_flags_documents_that_fail_rules(spark):
    phrase = generate_text(6, 1)
    line = generate_text(4, 2)
    texts = [
        generate_text(20),
        generate_text(19),
        " ".join(f"{phrase} {generate_text(9, seed)}" for seed in range(10, 20)),
        "\n".join(f"{line}\n{generate_text(6, seed)}" for seed in range(10, 20)),
        generate_text(30) + " " + generate_text(30),
        None,
    ]
    actual = evaluate_repetition(documents(spark, texts)).collect()
    assert [(row.base_failed, row.kept) for row in actual] == [
        (False, True),
        (True, False),
        (False, False),
        (False, False),
        (True, False),
        (True, False),
    ]
    assert actual[2].failed_rules == ["dup_5gram_chars", "dup_6gram_chars"]
    assert actual[3].failed_rules == ["dup_line_chars"]


def test_duplicate_fraction_equal_to_threshold_passes(spark):
    rules = RepetitionRules(min_words=1, max_ngram_shares={2: 0.4})
    result_df = evaluate_repetition(documents(spark, ["a b c a b", "a b a b"]), rules)
    assert [row.kept for row in result_df.collect()] == [True, False]


def test_handles_empty_input_and_null_text(spark):
    assert evaluate_repetition(documents(spark, [])).collect() == []
    assert evaluate_repetition(documents(spark, [None])).first().n_words == 0


def test_counts_match_reference_sql(spark, small):
    expected = run_sql(queries_sql.REPETITION_COUNTS, small, ["documents"])
    actual = queries.repetition_verdicts(spark, small)
    assert_same_rows(actual.select(actual.columns[: expected.num_columns]), expected)
