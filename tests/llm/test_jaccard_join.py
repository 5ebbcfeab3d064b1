import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from quotemill.llm import queries
from quotemill.llm.chosen_path import PathSearch
from quotemill.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.llm.support import (
    collect_sorted_tuples,
    make_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_text_rows,
    split_words,
)


def brute_force_jaccard_join(rows):
    """Compute each row's connected component and match count by comparing every pair that shares a shingle."""
    tokenized_docs = [split_words((text or "").lower()) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized_docs
    ]
    inverted_index = defaultdict(list)
    for row_idx, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row_idx)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    components = [{row_idx} for row_idx in range(len(rows))]
    match_counts = Counter()
    for (a, b), overlap in overlaps.items():
        if 5 * overlap >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap):
            match_counts.update([a, b])
            for row_idx in (merged := components[a] | components[b]):
                components[row_idx] = merged
    keys = [2**63 - 1 if doc_id is None else doc_id for doc_id, _ in rows]
    return sort_rows(
        (
            rows[row_idx][0],
            min(keys[member] for member in components[row_idx]),
            match_counts[row_idx],
        )
        for row_idx in range(len(rows))
    )


def test_matches_brute_force_on_dense_clusters_chains_ties_and_edge_cases(spark):
    rng = random.Random(0)
    base_words, chain_words, prefix_words, threshold_words = (
        generate_text(rng, count).split() for count in (150, 500, 60, 60)
    )

    def make_variant(num_changes):
        positions = rng.sample(range(len(base_words)), num_changes)
        return " ".join(
            f"x{rng.random()}" if pos in positions else word
            for pos, word in enumerate(base_words)
        )

    texts = [make_variant(rng.choice([0, 1, 1, 1, 2, 3, 6])) for _ in range(160)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        " ".join(prefix_words) + " " + generate_text(rng, rng.choice([5, 20, 80]))
        for _ in range(90)
    ]
    texts += [" ".join(threshold_words[:count]) for count in (44, 54, 35)] + [
        "One",
        "one\n",
        "",
    ]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    result_df = jaccard_join(
        make_documents_df(spark, rows, ["node", "root", "n_links", "hood"]),
        block_sets=16,
    )
    assert collect_sorted_tuples(result_df) == brute_force_jaccard_join(rows)


def test_near_duplicates_and_shared_templates_skip_blockwise_comparison(
    spark, monkeypatch
):
    rng = random.Random(0)
    base_text = generate_text(rng, 100)
    template = generate_text(rng, 100)
    texts = [f"{base_text} {i}" for i in range(100)] + [
        f"{template} x{i} {generate_text(rng, 14)}" for i in range(100)
    ]
    monkeypatch.setattr("quotemill.llm.jaccard_join._compare", None)
    rows = list(enumerate(texts))
    assert collect_sorted_tuples(
        jaccard_join(make_documents_df(spark, rows), block_sets=16)
    ) == brute_force_jaccard_join(rows)


def test_query_matches_brute_force(spark, data_set):
    assert collect_sorted_tuples(
        queries.ngram_jaccard_join(spark, data_set.folder)
    ) == brute_force_jaccard_join(read_text_rows(data_set))


@pytest.mark.parametrize("recall", [0.9, 0.99999])
def test_path_search_reaches_target_recall_at_similarity_threshold(recall):
    search = PathSearch(recall=recall)
    num_pairs = 3000
    tokens = np.random.default_rng(0).integers(0, 2**64, (num_pairs, 50), np.uint64)
    offsets = np.arange(num_pairs) * 45
    left, right = (
        search.sample_tokens(side.ravel(), offsets)
        for side in (tokens[:, :45], tokens[:, 5:])
    )
    shared_paths = (
        (left == right)
        .reshape(num_pairs, search.runs, search.depth)
        .all(axis=2)
        .sum(axis=1)
    )
    matching_samples = (left == right).sum(axis=1)
    assert (
        np.mean(
            (shared_paths > search.spare_runs)
            & (matching_samples >= search.least_agreement)
        )
        >= recall
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(random.Random(0), 100)
    docs_df = make_documents_df(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (2, text + " more"),
            (None, text),
            (4, None),
            (5, ""),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "row"
    ) == [(2, "row"), (4, "row"), (5, "row")]


def test_handles_empty_input_and_rejects_invalid_settings(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()
    assert PathSearch(threshold=1).least_agreement == PathSearch(threshold=1).samples
    with pytest.raises(ValueError, match="recall"):
        PathSearch(recall=1)
