"""Linear-time byte-pair encoding (BPE) of a single word.

A token sequence is the valid BPE encoding if and only if every adjacent pair is compatible, meaning it is
unchanged when re-encoded (Berglund and van der Merwe, 2023). The encoder therefore never replays merges. It takes
the longest match compatible with the previous token and backtracks when there is none. Each position is reachable
by only one path and is abandoned at most once, so the runtime is linear in the word length.
"""

import ahocorasick

# Sentinel for the end-of-word suffix, matched as a single character outside the byte alphabet.
END = chr(0x200)

# The pair compatibility cache is populated lazily and cleared when it exceeds this size.
PAIR_CACHE_SIZE = 1 << 19


class MergeEncoder:
    """Encodes a single word, given a vocabulary and its merges in rank order."""

    def __init__(
        self, vocabulary: dict[str, int], merges: list[tuple[str, str]]
    ) -> None:
        self._size = vocab_size = max(vocabulary.values()) + 1
        self._ranks = [-1] * vocab_size
        self._halves = [None] * vocab_size
        self._lengths = [0] * vocab_size
        self._merge_ranks: dict[int, int] = {}
        self._compatible: dict[int, bool] = {}

        # A merge is reachable only if its two tokens are reachable and compatible under the earlier merges.
        reachable = {
            text: token
            for text, token in vocabulary.items()
            if len(text.removesuffix(END)) == 1
        }
        for rank, (left, right) in enumerate(merges):
            if (
                left in reachable
                and right in reachable
                and self._stay_apart(reachable[left], reachable[right])
            ):
                token = reachable[left + right] = vocabulary[left + right]
                self._ranks[token], self._halves[token] = rank, (
                    reachable[left],
                    reachable[right],
                )
                self._merge_ranks[reachable[left] * vocab_size + reachable[right]] = (
                    rank
                )

        self._matcher = ahocorasick.Automaton()
        self._shorter = [-1] * vocab_size
        for text, token in reachable.items():
            self._matcher.add_word(text, (len(text) - 1, token))
            self._lengths[token] = len(text)
            prefixes = (
                text[:length]
                for length in range(len(text.removesuffix(END)) - 1, 0, -1)
            )
            self._shorter[token] = next(
                (reachable[prefix] for prefix in prefixes if prefix in reachable), -1
            )
        self._matcher.make_automaton()

    def encode(self, word: str) -> list[int]:
        longest_match = [-1] * (len(word) + 1)
        for match_end, (end_offset, token) in self._matcher.iter(word):
            longest_match[match_end - end_offset] = token
        longest_match[-1] = 0
        if len(self._compatible) > PAIR_CACHE_SIZE:
            self._compatible.clear()

        lengths = self._lengths
        next_prefix = self._shorter
        pair_cache = self._compatible
        vocab_size = self._size
        tokens = []
        pos = 0
        token = longest_match[0]
        word_length = len(word)
        while pos < word_length:
            if token < 0:
                longest_match[pos] = -1
                token = tokens.pop()
                pos -= lengths[token]
            elif longest_match[end := pos + lengths[token]] >= 0:
                is_compatible = (
                    pair_cache.get(pair_key := tokens[-1] * vocab_size + token)
                    if tokens
                    else True
                )
                if is_compatible is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        tokens[-1], token
                    )
                if is_compatible:
                    tokens.append(token)
                    pos, token = end, longest_match[end]
                    continue
            token = next_prefix[token]
        return tokens

    def _stay_apart(self, left: int, right: int) -> bool:
        """Check that no earlier merge crosses the tokens' boundary, by undoing their merges in reverse rank order."""
        ranks, rank_limit = self._ranks, float("inf")
        while (
            self._merge_ranks.get(left * self._size + right, rank_limit) >= rank_limit
        ):
            if ranks[left] > ranks[right]:
                rank_limit = ranks[left]
                left = self._halves[left][1]
            elif ranks[right] >= 0:
                # Equal-rank merges apply left to right, so here the cross-boundary merge takes precedence on a tie.
                rank_limit = ranks[right] + 1
                right = self._halves[right][0]
            else:
                return True
        return False
