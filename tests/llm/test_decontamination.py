import random

import pytest

from quotemill.llm import queries
from quotemill.llm.decontamination import (
    ContaminationRule,
    decontaminate,
    flag_contaminated,
)
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_text_rows,
)

# Synthetic benchmark questions.
QUESTION_TEMPLATE = "{} carries {} {} of sand to the old mill, where {} takes away {} {} of it. How much does {} still carry?"
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Alice", 12, "kg", "Bob", 5, "kg", "Alice")
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, "name the largest gas planet"),
    (3, "1 + 2 * 3 - 4 / 5 + 6 * 7 - 8 = 9"),
]
EDGE_CASE_ITEMS = [
    (4, None),
    (5, ""),
    (6, "one"),
    (None, "which river runs through the grey valley at dusk"),
]


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id BIGINT, text STRING").selectExpr(
        "*", "'clash' AS window"
    )


def test_flags_reparameterized_questions_only_with_consistent_substitutions(spark):
    cases = {
        ORIGINAL_QUESTION: (True, [1], False),
        ORIGINAL_QUESTION.upper().replace(" ", "!!\n"): (True, [1], False),
        ORIGINAL_QUESTION[:70]: (True, [1], False),
        QUESTION_TEMPLATE.format(
            "Zoë", "1,250.5", "pounds", "Kim", "seven", "pounds", "Zoë"
        ): (True, [1], True),
        QUESTION_TEMPLATE.format("Zoë", 8, "tons", "Kim", 8, "tons", "Zoë"): (
            True,
            [1],
            True,
        ),
        QUESTION_TEMPLATE.format("Zoë", 8, "tons", "Kim", 3, "tons", "Lee"): (
            False,
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Zoë", 8, "tons", "Zoë", 3, "tons", "Zoë"): (
            False,
            [],
            False,
        ),
        QUESTION_TEMPLATE.format("Zoë", 8, "tons", "Kim", 3, "miles", "Zoë"): (
            False,
            [],
            False,
        ),
        "of sand to the old mill": (False, [], False),
        "Name the largest gas planet!": (True, [2], False),
        BENCHMARK_ITEMS[-1][1]: (True, [3], False),
        "9 8 7 6 5 4 3 2 1 0": (False, [], False),
        EDGE_CASE_ITEMS[-1][1]: (True, [], False),
    }
    rng = random.Random(0)
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    docs_df = make_documents_df(
        spark, rows + make_edge_case_rows(), ["item_id", "coverage", "window"]
    )
    flagged_df = flag_contaminated(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())]
    expected += [(doc_id, False, [], False) for doc_id, _ in make_edge_case_rows()]
    assert collect_sorted_tuples(flagged_df.drop("coverage")) == sort_rows(expected)


def test_flags_reparameterized_questions_that_are_mostly_placeholders(spark):
    # Synthetic benchmark questions.
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who won?"
    )
    mean_template = "the mean of {} {} {} {} {} {} {} {} {}"
    items = [
        (1, race_template.format("Tom", 5, 30, "Ann", 8, 45)),
        (2, mean_template.format(*range(9))),
    ]
    cases = {
        race_template.format("Kim", 7, 41, "Lee", 9, 52): ([1], 1.0, True),
        race_template.format("Kim", 7, 41, "Kim", 9, 52): ([], 0.0, False),
        mean_template.format(*range(20, 29)): ([2], 1.0, True),
        mean_template.format(*[20] * 9): ([], 0.0, False),
    }
    rng = random.Random(0)
    rows = [
        (doc_id, f"{generate_text(rng, 30)} {text} {generate_text(rng, 30)}")
        for doc_id, text in enumerate(cases)
    ]
    flagged_df = flag_contaminated(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [(doc_id, *outcome) for doc_id, outcome in enumerate(cases.values())]
    assert collect_sorted_tuples(flagged_df.drop("contaminated")) == expected


def test_decontaminate_matches_at_any_offset_but_not_across_documents(spark):
    long_text = generate_text(random.Random(0), 50_000) + " " + ORIGINAL_QUESTION
    rows = [
        (1, "name the largest"),
        (2, "gas planet"),
        (3, long_text),
        (3, long_text),
        (3, "clean"),
    ]
    rows += [(None, ORIGINAL_QUESTION * 200), (None, None)]
    docs_df = make_documents_df(spark, rows).coalesce(1)
    clean_df = decontaminate(docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS))
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == sort_rows(
        [*rows[:2], (3, "clean"), (None, None)]
    )


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert (
        decontaminate(
            make_documents_df(spark, [(1, ORIGINAL_QUESTION)]),
            make_benchmark_df(spark, []),
        ).count()
        == 1
    )
    assert (
        decontaminate(
            make_documents_df(spark, [(1, None)]), make_benchmark_df(spark, [(1, None)])
        ).count()
        == 1
    )
    with pytest.raises(ValueError, match="shortest_item"):
        ContaminationRule(window=3)


def test_query_flags_exactly_the_documents_containing_benchmark_items(spark, data_set):
    items = [text.upper() for _, text in read_text_rows(data_set, "benchmark")]
    expected = [
        (doc_id, any(item in text.upper() for item in items))
        for doc_id, text in read_text_rows(data_set)
    ]
    flagged_df = queries.benchmark_decontamination(spark, data_set.folder)
    assert collect_sorted_tuples(flagged_df, "doc_id", "contaminated") == sort_rows(
        expected
    )
