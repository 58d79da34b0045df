import random
from os.path import commonprefix

from riskloom.llm.line_dedup import find_repeated_runs, remove_repeated_runs
from riskloom.llm.queries import deduplicated_lines
from riskloom.llm.scratch import Scratch
from riskloom.llm.suffix_array import suffix_array
from riskloom.llm.tables import read_corpus_table
from riskloom.sizing import create_small_dataframe
from tests.llm.corpus import make_documents, get_physical_plan, make_text


def reference_dedup(texts, min_lines=2, min_words=50):
    """Deduplicate runs of lines by brute force, tracking runs of every length in document and line order."""
    seen, deduplicated = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        non_blank = [
            (line_no, line.strip(" \t\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        for start in range(len(non_blank)):
            for stop in range(start + 1, len(non_blank) + 1):
                line_numbers, run = zip(*non_blank[start:stop])
                if run in seen and (
                    len(run) >= min_lines or len(" ".join(run).split()) >= min_words
                ):
                    removed.update(range(line_numbers[0], line_numbers[-1] + 1))
                seen.add(run)
        deduplicated[doc_id] = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in removed
        )
    return deduplicated


def test_suffix_array_and_lcp_match_naive_sort(spark):
    rng = random.Random(6)
    base = rng.choices([-3, 0, 8], k=130)
    sequences = [
        base,
        base[:101] + [5] + base[102:],
        base[7:120],
        [8] * 70,
        [8] * 45 + [0],
        [0],
        [0],
    ]
    sequences += [rng.choices([-3, 0], k=rng.randint(1, 20)) for _ in range(20)]
    rows = [
        (key, pos, s[pos], len(s), len(s) - pos)
        for key, s in enumerate(sequences)
        for pos in range(len(s))
    ]
    symbols_df = create_small_dataframe(
        spark,
        rows,
        "key bigint, position int, symbol bigint, length int, remaining int",
    )
    with Scratch("test") as scratch:
        actual = sorted(
            suffix_array(symbols_df, ["key"], scratch)
            .select("rank", "key", "position", "lcp")
            .collect()
        )

    suffixes = sorted((sequences[key][pos:], key, pos) for key, pos, *_ in rows)
    prev_suffixes = [[], *(suffix for suffix, _, _ in suffixes)]
    assert actual == [
        (n, key, pos, len(commonprefix([prev_suffixes[n], s])))
        for n, (s, key, pos) in enumerate(suffixes)
    ]


def test_dedup_matches_reference_across_many_partitions(spark, cluster_plans):
    rng = random.Random(7)
    lines = ["", " ", "a", "b", " b\r", "c d", "e  f\tg", "h i j k l", "m n"]

    def random_line():
        return (
            rng.choice(lines)
            if rng.random() < 0.85
            else make_text(rng.getrandbits(32), 6)
        )

    texts = {
        doc_id: "\n".join(random_line() for _ in range(rng.randint(1, 8)))
        for doc_id in range(-20, 130)
    }
    deduplicated_df = remove_repeated_runs(
        make_documents(spark, texts.items()), min_lines=3, min_words=5
    )
    assert (
        {row.doc_id: row.text for row in deduplicated_df.collect()}
        == reference_dedup(texts, 3, 5)
        != texts
    )


def test_repeated_runs_are_maximal_and_exclude_first_occurrence(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "own\na\nb\n\nc\nd\nmore\na\nlast\nc\nd")]
    runs_df = find_repeated_runs(make_documents(spark, rows)).drop("text_hash")
    assert sorted(runs_df.collect()) == [(2, 1, 5, 4), (2, 9, 10, 2)]


def test_handles_edge_case_rows(spark):
    passage = make_text(1, 50)
    long_text = "\n".join(f"line {line_no}" for line_no in range(50_000))
    rows = [
        (1, passage),
        (1, passage),
        (2, None),
        (3, ""),
        (None, passage),
        (4, passage),
        (5, f"{long_text}\n{passage}"),
    ]
    deduplicated_df = remove_repeated_runs(
        make_documents(spark, rows, "text_hash", "position", "n_runs")
    )
    expected = [(*row, 0) for row in rows[:5]] + [(4, "", 1), (5, long_text, 1)]
    actual = [
        tuple(row)
        for row in deduplicated_df.select("doc_id", "text", "n_lines_removed").collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert (
        deduplicated_df.first().text_hash == "extra"
        and "Python" not in get_physical_plan(deduplicated_df)
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_runs(make_documents(spark, [])).collect() == []


def test_query_matches_reference(spark, small_data):
    texts = dict(
        read_corpus_table(spark, small_data, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert dict(
        deduplicated_lines(spark, small_data).select("doc_id", "text").collect()
    ) == reference_dedup(texts)
