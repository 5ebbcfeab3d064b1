import random
import time

import pytest
from quotemill.llm import line_dedup, long_lines, queries
from quotemill.llm.edit_distance import (
    banded_distance,
    distance_upper_bound,
    bounded_distance,
    is_within_distance,
)
from quotemill.llm.line_dedup import dedup_lines
from quotemill.llm.sharing import workspace
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    generate_text,
    read_text_rows,
)

COLUMNS = ("doc_id", "text", "n_lines", "n_exact_repeats", "n_near_repeats")


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for right_char, diagonal, up in zip(right, prev_row, prev_row[1:]):
            row.append(min(diagonal + (left_char != right_char), up + 1, row[-1] + 1))
    return row[-1]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.choice(
            [0, len(text), rng.randrange(len(text) + 1), rng.randrange(len(text) + 1)]
        )
        text = (
            text[:pos]
            + rng.choice(["", "a", "é", "\U0001f33e"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def brute_force_line_dedup(rows, max_edits, min_chars):
    seen = set()
    for doc_id, text in sorted(rows):
        retained_lines = []
        n_lines = 0
        n_exact = 0
        n_near = 0
        for line in (text or "").split("\n"):
            stripped = line.strip(" \t\r\x0b\x0c")
            lengths = range(
                max(min_chars, len(stripped) - max_edits), len(stripped) + max_edits + 1
            )
            candidates = [other for other in seen if len(other) in lengths]
            if stripped and stripped in seen:
                n_exact += 1
            elif len(stripped) >= min_chars and any(
                distance(stripped, other) <= max_edits for other in candidates
            ):
                n_near += 1
            else:
                retained_lines.append(line)
            n_lines += bool(stripped)
            seen.add(stripped)
        yield doc_id, (
            text
            if not n_lines
            else "" if n_lines == n_exact + n_near else "\n".join(retained_lines)
        ), n_lines, n_exact, n_near


@pytest.mark.parametrize("max_edits", [0, 1, 2, 5])
def test_banded_distance_matches_full_levenshtein(spark, max_edits):
    rng = random.Random(max_edits)
    texts = [
        "".join(rng.choices("aab", k=rng.choice([1, 2, 5, 9, 80]))) for _ in range(600)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, rng.randint(0, 2 * max_edits + 2)))
        for text in texts
    ]
    pairs = [(a, b) for a, b in pairs if b and abs(len(a) - len(b)) <= max_edits]
    actual = (
        spark.createDataFrame(pairs, ["a", "b"])
        .selectExpr("*", banded_distance("a", "b", max_edits))
        .collect()
    )
    assert [min(d, max_edits + 1) for *_, d in actual] == [
        min(distance(a, b), max_edits + 1) for a, b, _ in actual
    ]


@pytest.mark.parametrize(("max_edits", "bucket_lines"), [(2, 256), (3, 2)])
def test_dedup_matches_brute_force_regardless_of_bucket_size(
    spark, max_edits, bucket_lines
):
    rng = random.Random(0)
    base_lines = [
        generate_text(rng, 20, 20)[:length]
        for length in (4, 8, 9, 12, 23, 24, 30, 32, 40, 47, 48)
    ] + ["ab" * 9]
    lines = [
        apply_random_edits(rng, rng.choice(base_lines), rng.randint(0, 6))
        for _ in range(300)
    ] + ["", " "] * 20
    rng.shuffle(lines)
    rows = list(
        enumerate(
            [*("\n".join(lines[start::80]) for start in range(80)), *EDGE_CASE_TEXTS],
            -3,
        )
    )
    result_df = dedup_lines(
        make_documents_df(spark, rows).repartition(3), max_edits, 8, bucket_lines
    )
    expected = sort_rows(brute_force_line_dedup(rows, max_edits, 8))
    assert (
        collect_sorted_tuples(result_df, *COLUMNS) == expected
        and sum(row[-1] for row in expected) > 80
    )


def test_edit_threshold_scales_with_line_length_regardless_of_spacing(spark):
    # Synthetic, deliberately corrupted texts. Edits are evenly spaced and include both ends, so most segments differ.
    rng, lines, expected = random.Random(3), [], []
    for length in (40, 56, 57, 58, 59, 60, 61, 66, 79, 80, 95, 100, 114, 140, 240, 700):
        for space_probability in (0, 0.3, 0.6, 1):
            for extra_edits in (0, 1):
                words = generate_text(rng, length, length).split()
                base_line = (
                    "".join(
                        word + " " * (rng.random() < space_probability)
                        for word in words
                    )[: length - 1]
                    + "."
                )
                variant = base_line
                num_edits = length // 20 + extra_edits
                replacement, num_deleted = rng.choice(
                    [("", 1), ("x", 1), ("\U0001f33e", 1), ("x", 0)]
                )
                for edit_idx in reversed(range(num_edits)):
                    pos = edit_idx * (length - 1) // (num_edits - 1)
                    variant = variant[:pos] + replacement + variant[pos + num_deleted :]
                pair = rng.sample([base_line, variant.strip()], 2)
                lines += pair
                expected += [
                    0,
                    int(distance(*pair) <= max(2, max(map(len, pair)) // 20)),
                ]
    result_df = dedup_lines(make_documents_df(spark, list(enumerate(lines))))
    assert (
        collect_sorted_tuples(result_df, "doc_id", "n_near_repeats")
        == sort_rows(enumerate(expected))
        and 60 < sum(expected) < 90
    )


def test_dense_cluster_is_deduplicated_exactly_without_materializing_pairs(
    spark, monkeypatch
):
    # Synthetic, deliberately corrupted texts. Most pairs are just above the edit distance threshold.
    monkeypatch.setattr(long_lines, "_SAMPLE_CHARS", 50_000)
    rng, row_counts = random.Random(4), []
    base_line = generate_text(rng, 80, 80)[:237]
    texts = dict.fromkeys(
        apply_random_edits(rng, base_line, rng.randint(12, 28)).strip()
        for _ in range(400)
    )
    lines_df = spark.createDataFrame(enumerate(texts), "id BIGINT, line STRING")
    lines_df = lines_df.selectExpr(
        "*", "struct(id AS doc_key) AS place", "length(line) AS chars"
    )
    join_condition = "b.id < a.id AND levenshtein(a.line, b.line, int(greatest(a.chars, b.chars) div 20)) >= 0"
    expected = {
        row.id
        for row in lines_df.alias("a")
        .join(lines_df.alias("b"))
        .filter(join_condition)
        .select("a.id")
        .collect()
    }
    with workspace(spark) as checkpoint:

        def checkpoint_and_count(df):
            checkpointed_df = checkpoint(df)
            row_counts.append(checkpointed_df.count())
            return checkpointed_df

        actual = {
            row.place.doc_key
            for row in long_lines.long_repeats(
                lines_df, 5, 3, 64, checkpoint_and_count
            ).collect()
        }
    assert actual == expected and 40 < len(expected) < 360
    assert max(row_counts) < 20 * len(texts)


def run_duplicate_search(spark, texts) -> tuple[set[int], list]:
    """Return the indices of texts that are near-duplicates of an earlier one, and the rows of all intermediate tables."""
    lines_df = spark.createDataFrame(enumerate(texts), "id BIGINT, line STRING")
    lines_df, intermediate_rows = (
        lines_df.selectExpr(
            "*", "struct(id AS doc_key) AS place", "length(line) AS chars"
        ),
        [],
    )
    with workspace(spark) as checkpoint:

        def checkpoint_and_record(df):
            checkpointed_df = checkpoint(df)
            intermediate_rows.extend(checkpointed_df.collect())
            return checkpointed_df

        return {
            row.place.doc_key
            for row in long_lines.long_repeats(
                lines_df, 5, 3, 64, checkpoint_and_record
            ).collect()
        }, intermediate_rows


@pytest.mark.parametrize("task_chars", [1, 10**6])
def test_lines_that_only_share_a_phrase_are_never_compared(
    spark, monkeypatch, task_chars
):
    monkeypatch.setattr(long_lines, "_TASK_CHARS", task_chars)
    rng = random.Random(5)
    texts = [
        f"harvest of barley fell {generate_text(rng, 250, 250)}"[:1000]
        for _ in range(60)
    ]
    duplicate_ids, intermediate_rows = run_duplicate_search(
        spark, [*texts, f"{texts[7]} again"]
    )
    assert duplicate_ids == {60}
    assert {row.id for row in intermediate_rows if "line" in row} == {7, 60}


def test_finds_matches_across_batches_regardless_of_which_line_is_longer(
    spark, monkeypatch
):
    monkeypatch.setattr(long_lines, "_SAMPLE_CHARS", 30_000)
    rng = random.Random(6)
    base_lines = [generate_text(rng, 80, 80)[:length] for length in range(80, 280)]
    texts = [
        text
        for base_line in base_lines
        for text in rng.sample([base_line, base_line[len(base_line) // 20 :]], 2)
    ]
    assert run_duplicate_search(spark, texts)[0] == set(range(1, len(texts), 2))


def test_few_long_lines_in_large_bucket_are_spread_across_all_tasks(spark):
    members_df = spark.range(100).selectExpr(
        "id % 2 AS bucket", "600 AS chars", "if(id % 2 = 0, 50, 7000) AS lines"
    )
    slices_df = long_lines._slices(
        members_df.selectExpr("*", "boolean(NULL) AS settled"), 256, 12
    )
    assert collect_sorted_tuples(slices_df) == [(0, 1), (1, 12)]


def test_distance_upper_bound_never_underestimates_and_is_exact_for_sparse_edits(spark):
    # Synthetic, deliberately corrupted texts.
    rng = random.Random(8)
    texts = [
        generate_text(rng, num_words, num_words) for num_words in (1, 10, 50, 300)
    ] + ["ab " * 100, "a" * 200]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits) or "a")
        for text in texts
        for num_edits in range(0, 90, 3)
    ]
    pairs += [(left, right) for left in texts for right in texts]
    pairs.append((texts[3], f"{texts[3][3:700]}\U0001f33e#{texts[3][701:]}!"))
    distance_exprs = [distance_upper_bound("a", "b", "30"), "levenshtein(a, b)"]
    actual = (
        spark.createDataFrame(pairs, ["a", "b"]).selectExpr(*distance_exprs).collect()
    )
    assert all(bound >= exact for bound, exact in actual) and tuple(actual[-1]) == (
        6,
        6,
    )


def test_bounded_distance_is_correct_on_both_sides_of_threshold(spark):
    # Synthetic, deliberately corrupted texts.
    rng = random.Random(9)
    texts = [
        generate_text(rng, num_words, num_words) for num_words in (1, 10, 50, 300)
    ] + ["a", "ab " * 100, "a" * 257]
    texts += [
        "".join(rng.choices("aab", k=length)) for length in (2, 3, 4, 8, 16, 17, 128)
    ]
    pairs = [
        (text, apply_random_edits(rng, text, num_edits) or "a")
        for text in texts
        for num_edits in range(40)
    ]
    pairs += [(left, right) for left in texts for right in texts]
    pairs += [
        (text, text[shift:] + text[:shift]) for text in texts for shift in (1, 5, 40)
    ]
    pairs_df = spark.createDataFrame(pairs + [pair[::-1] for pair in pairs], ["a", "b"])
    pairs_df = pairs_df.selectExpr("*", "levenshtein(a, b) AS exact")
    pairs_df = pairs_df.selectExpr(
        "*", "explode(array(0, 7, greatest(exact - 1, 0), exact, exact + 1)) AS edits"
    )
    result_df = pairs_df.selectExpr(
        "exact",
        "edits",
        bounded_distance("a", "b", "edits"),
        is_within_distance("a", "b", "edits"),
    )
    for exact, max_edits, *actual in result_df.collect():
        assert actual == ([exact, True] if exact <= max_edits else [None, False])


def test_long_line_comparison_time_scales_with_edit_count(spark):
    # Synthetic, deliberately corrupted text. An algorithm quadratic in line length would take minutes.
    line = generate_text(random.Random(10), 70_000, 70_000)[:400_000]
    variant = "".join(
        f"#{line[start + 1 : start + 2000]}" for start in range(0, len(line), 2000)
    )
    pair_df = spark.createDataFrame([(line, variant)], ["a", "b"])
    start_time = time.monotonic()
    assert tuple(
        pair_df.selectExpr(
            is_within_distance("a", "b", "199"), is_within_distance("a", "b", "200")
        ).first()
    ) == (False, True)
    assert time.monotonic() - start_time < 30


def test_length_filter_pushdown_skips_most_stored_lines(spark, monkeypatch):
    scanned_row_counts = []

    def record_scan_metrics(lines_df, *args):
        filtered_df = lines_df.filter("chars BETWEEN 100 AND 104")
        assert len(filtered_df.collect()) == 500
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scanned_row_counts.append(scan.metrics().apply("numOutputRows").value())
        return filtered_df.select("place")

    monkeypatch.setattr(line_dedup, "long_repeats", record_scan_metrics)
    dedup_lines(
        spark.range(30_000).selectExpr(
            "id AS doc_id", "rpad(id, int(60 + id % 300), 'x') AS text"
        )
    )
    assert scanned_row_counts[0] < 10_000


def test_handles_null_ids_duplicate_rows_long_lines_and_column_name_conflicts(spark):
    long_line = generate_text(random.Random(1), 20_000, 20_000)
    near_duplicate = f"{long_line[:500]}#{long_line[501:]}!"
    rows = [
        (None, "x\nlast"),
        (2, f"x\n {near_duplicate}\r\nz"),
        (1, f"x\n{long_line}"),
        (1, f"x\n{long_line}"),
        (1, "y"),
    ]
    docs_df = make_documents_df(spark, rows, ["line", "lines", "near", "N_LINES"])
    result_df = dedup_lines(docs_df)
    first_row = (1, f"x\n{long_line}", 2, 0, 0)
    expected = [
        first_row,
        first_row,
        (1, "y", 1, 0, 0),
        (2, "z", 3, 1, 1),
        (None, "last", 2, 1, 0),
    ]
    assert collect_sorted_tuples(result_df, *COLUMNS) == sort_rows(expected)
    assert result_df.columns == [*docs_df.columns[:-1], *COLUMNS[2:]]
    assert result_df.first()[2:9] == tuple(docs_df.columns[2:9])


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert dedup_lines(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="max_edits"):
        dedup_lines(make_documents_df(spark, []), max_edits=3, min_chars=3)
    with pytest.raises(ValueError, match="edit_percent"):
        dedup_lines(make_documents_df(spark, []), edit_percent=0.05)


def test_query_removes_duplicate_lines(spark, data_set):
    rows = queries.line_dedup(spark, data_set.folder).collect()
    retained_lines = [
        line.strip() for row in rows for line in row.text.split("\n") if line.strip()
    ]
    distinct_lines = {
        line.strip()
        for _, text in read_text_rows(data_set)
        for line in text.split("\n")
    } - {""}
    assert (
        len(retained_lines)
        == len(set(retained_lines))
        == len(distinct_lines) - sum(row.n_near_repeats for row in rows)
    )
