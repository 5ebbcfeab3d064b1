"""Candidate generation for the Chosen Path similarity join (Christiani, Pagh and Sivertsen, 2018).

MinHash samples one token from each set per run and level, so two sets get the same token with probability equal to
their Jaccard similarity. Each run buckets all sets by their first token, compares small buckets by brute force, and
splits the remaining buckets by the next token. The number of runs is chosen to guarantee the target recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate
from quotemill.llm.batches import hash_integers, offsets_to_run_ids, unpack
from quotemill.llm.sharing import Materializer
from quotemill.operators.joins import enable_skew_split


@dataclass(frozen=True)
class PathSearch:
    """Search parameters for achieving ``recall`` at similarity ``threshold``, and higher recall above it.

    A bucket with more than ``bucket_sets`` sets after ``depth`` splits is oversized. Similar sets share more than
    ``spare_runs`` paths, so a set can skip that many oversized buckets. This avoids pairing sets that only share
    boilerplate. Sets that land in more oversized buckets than that are all passed to the exact comparison.
    """

    threshold: float = 0.8
    recall: float = 0.99999
    depth: int = 3
    bucket_sets: int = 32
    spare_runs: int = 8

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must be in (0, 1], and recall in (0, 1)")
        if self.depth < 1 or self.bucket_sets < 2 or self.spare_runs < 0:
            raise ValueError(
                "depth must be at least 1, bucket_sets at least 2, and spare_runs at least 0"
            )

    @cached_property
    def runs(self) -> int:
        """Minimum number of runs to stay within half the false-negative budget. The sketch filter uses the rest."""
        collision_prob = self.threshold**self.depth
        return next(
            runs
            for runs in count(self.spare_runs + 1)
            if self._is_rare(self.spare_runs, runs, collision_prob)
        )

    @property
    def samples(self) -> int:
        return self.runs * self.depth

    @cached_property
    def least_agreement(self) -> int:
        """Minimum number of sampled tokens on which two similar sets match, with high probability."""
        return next(
            matches
            for matches in count()
            if not self._is_rare(matches, self.samples, self.threshold)
        )

    def sample_tokens(self, tokens: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return a row of MinHash samples for each non-empty set of 64-bit hashes, with set offsets in ``starts``."""
        high_bits = (tokens >> 32).astype(np.uint32)
        factors = hash_integers(np.arange(self.samples)).astype(np.uint32) | 1
        return np.stack(
            [np.minimum.reduceat(high_bits * factor, starts) for factor in factors],
            axis=1,
        )

    def _is_rare(self, max_successes: int, trials: int, probability: float) -> bool:
        """Return whether the binomial CDF at ``max_successes`` is within half the false-negative budget."""
        if probability == 1:
            return max_successes < trials
        log_odds = math.log(probability / (1 - probability))
        log_p0 = trials * math.log1p(-probability)
        cdf = sum(
            math.exp(math.log(math.comb(trials, k)) + k * log_odds + log_p0)
            for k in range(max_successes + 1)
        )
        return cdf <= (1 - self.recall) / 2


def find_candidate_links(
    sets: DataFrame, search: PathSearch, materializer: Materializer
) -> DataFrame:
    """Return edges from ``node`` to a smaller ``root`` that connect similar sets, at most one per bucket member.

    ``sets`` must have a ``node`` id, its ``sampled`` tokens, and a ``sketch`` with one byte per sampled token. All runs
    are processed together, so the search takes one pass per level.
    """
    token_cols = [f"token_{level}" for level in range(search.depth)]
    token_fields = ", ".join(
        f"sampled[run * {search.depth} + {level}] AS {name}"
        for level, name in enumerate(token_cols)
    )
    initial_paths = f"transform(sequence(0, {search.runs - 1}), run -> struct(bigint(run) AS path, {token_fields}))"
    paths = sets.selectExpr("node", f"inline_outer({initial_paths})")
    leaves = None
    while token_cols:
        paths = paths.selectExpr(
            "node", f"xxhash64(path, {token_cols.pop(0)}) AS path", *token_cols
        )
        buckets = enable_skew_split(
            aggregate(
                paths, ["path"], {"sets": "count(*)", "root": "min(node)"}
            ).filter("sets > 1")
        )
        paths = materializer(paths.join(buckets, "path"))
        new_leaves = paths.filter(f"sets <= {search.bucket_sets}").select(
            "path", "node"
        )
        paths = paths.filter(f"sets > {search.bucket_sets}")
        leaves = new_leaves if leaves is None else leaves.union(new_leaves)

    oversized = aggregate(paths, ["node"], {"roots": "collect_list(root)"}).filter(
        f"size(roots) > {search.spare_runs}"
    )
    oversized_links = oversized.selectExpr(
        "node", "explode(array_distinct(roots)) AS root"
    ).filter("root < node")
    return _compare_within_buckets(leaves, sets, search.least_agreement).union(
        oversized_links
    )


def least_linked(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its connected component, given edges from ``left`` to ``right``."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots


def _compare_within_buckets(
    leaves: DataFrame, sets: DataFrame, min_matches: int
) -> DataFrame:
    """Compare sketches pairwise within each small bucket, after deduplicating identical buckets across runs."""
    buckets = aggregate(leaves, ["path"], {"nodes": "sort_array(collect_list(node))"})
    members = aggregate(buckets, ["nodes"], {"path": "min(path)"}).selectExpr(
        "path", "explode(nodes) AS node"
    )
    members = members.join(sets.select("node", "sketch"), "node")
    buckets = aggregate(
        members, ["path"], {"members": "sort_array(collect_list(struct(node, sketch)))"}
    )

    def compare_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, sketches = batch["members"].flatten().flatten()
            sketches = unpack(sketches)[0].reshape(len(nodes), -1)
            offsets = np.asarray(batch["members"].offsets)
            bucket_ids = offsets_to_run_ids(offsets)
            pairs = []
            for gap in range(1, np.diff(offsets).max()):
                left = np.flatnonzero(bucket_ids[gap:] == bucket_ids[:-gap])
                left = left[
                    np.count_nonzero(sketches[left] == sketches[left + gap], axis=1)
                    >= min_matches
                ]
                pairs.append([left, left + gap])
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(least_linked(len(nodes), *np.hstack(pairs))),
                }
            )

    return (
        buckets.select("members")
        .mapInArrow(compare_sketches, "node BIGINT, root BIGINT")
        .filter("root < node")
    )
