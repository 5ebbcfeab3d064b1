"""Turns texts into templates, in which numbers, names and units are typed slots, and hashes their token windows."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quotemill.llm import batches

# A token's kind is stored in the two lowest bits of its slot value.
LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()

# Common units of length, mass, volume, time, money, proportion, temperature and speed. Plurals in -s also match.
UNIT_WORDS = """mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches foot
    feet ft yard mile mg g kg milligram gram kilogram ton tonne ounce oz pound lb ml l milliliter liter millilitre litre
    gallon pint quart cup second sec minute min hour hr day week month year $ € £ ¥ dollar euro cent yen % percent °
    degree celsius fahrenheit mph kph""".split()

# English words that often open a sentence, and are not names although they are capitalised.
SENTENCE_OPENERS = """a after all an and are as at before but by calculate can compute did do does each every find for
    from he her his how i if in is it its let my no now of on our she so suppose that the their then there these they
    this those to was we were what when where which while who why will with you your""".split()

_TOKEN_PATTERN = r"(\pN+(?:[.,:/]\pN+)*|[\pL\pM]+|[$€£¥%°])|(?s:.)"
_EDGE_PUNCTUATION = ".,;:!?\"'()[]"


class Tokens(NamedTuple):
    """A tokenized batch of texts: the hash of each lowercased token, its kind, and the start offset of each text."""

    hashes: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def masked(self) -> np.ndarray:
        """Return the token hashes with each slot replaced by the hash of its kind."""
        return np.where(
            self.kinds == LITERAL,
            self.hashes,
            batches.hash_integers(np.arange(4))[self.kinds],
        )

    def literals_before(self) -> np.ndarray:
        """Return the number of literal tokens before each token, followed by the total."""
        return batches.lengths_to_offsets(self.kinds == LITERAL)

    def windows(self, widths: Iterable[int]) -> Iterator[tuple[int, bool, np.ndarray]]:
        """Yield ``(width, is_template, hashes)`` for the sliding windows of each width, verbatim and then masked."""
        masked = self.masked()
        for width in widths:
            yield width, False, batches.hash_windows(self.hashes, width)
            yield width, True, batches.hash_windows(masked, width)

    def slot_dense(self, width: int) -> np.ndarray:
        """Return the starts of windows that are less than half literal, and so too generic to use as templates."""
        prefix_sums = self.literals_before()
        return np.flatnonzero(2 * (prefix_sums[width:] - prefix_sums[:-width]) < width)

    def widened(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return starts and widths of the slot-dense windows, extended to either side to hold ``width / 2`` literals."""
        dense = self.slot_dense(width)
        prefix_sums = self.literals_before()
        min_literals = (width + 1) // 2
        literals = np.flatnonzero(self.kinds == LITERAL)
        right = dense[prefix_sums[dense] + min_literals <= len(literals)]
        left = dense[prefix_sums[dense + width] >= min_literals]
        starts = np.concatenate(
            [right, literals[prefix_sums[left + width] - min_literals]]
        )
        stops = np.concatenate(
            [literals[prefix_sums[right] + min_literals - 1] + 1, left + width]
        )
        return starts, stops - starts

    def describe(
        self,
        starts: np.ndarray,
        widths: int | np.ndarray,
        is_template: bool,
        hashes: np.ndarray,
    ) -> dict:
        """Build the ``row``, ``width``, ``place``, ``window`` (hash) and ``slots`` columns for the given windows.

        Windows that cross a text boundary are dropped. A template must have both a slot and a literal token.
        """
        widths = np.broadcast_to(widths, starts.shape)
        rows = np.searchsorted(self.offsets, starts, side="right") - 1
        in_bounds = starts + widths <= self.offsets[rows + 1]
        starts = starts[in_bounds]
        widths = widths[in_bounds]
        rows = rows[in_bounds]
        hashes = hashes[in_bounds]
        positions = batches.run_indices(starts, widths)
        window_ids = batches.offsets_to_run_ids(batches.lengths_to_offsets(widths))
        is_slot = (self.kinds[positions] != LITERAL) & is_template
        slot_counts = np.bincount(window_ids[is_slot], minlength=len(starts))
        is_valid = (0 < slot_counts) & (slot_counts < widths) | (not is_template)
        slot_positions = positions[is_slot & is_valid[window_ids]]
        slot_values = (
            self.hashes[slot_positions] << 2 | self.kinds[slot_positions]
        ).view(np.int64)
        return {
            "row": rows[is_valid],
            "width": widths[is_valid],
            "place": (starts - self.offsets[rows])[is_valid],
            "window": hashes[is_valid].view(np.int64),
            "slots": batches.list_array(
                batches.lengths_to_offsets(slot_counts[is_valid]), slot_values
            ),
        }


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into words, numbers and unit symbols, dropping other characters. Capitalised words count as names."""
    words = batches.split_words(texts)
    trimmed = pc.ascii_trim(words.vocabulary, _EDGE_PUNCTUATION)
    non_alpha = pc.invert(pc.utf8_is_alpha(trimmed))
    spaced = pc.replace_with_mask(
        trimmed,
        non_alpha,
        pc.replace_substring_regex(trimmed.filter(non_alpha), _TOKEN_PATTERN, r"\1 "),
    )
    vocabulary, codes, offsets = batches.split_words(spaced)

    lower = pc.utf8_lower(vocabulary)
    lexicon = dict.fromkeys(
        [*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS if len(unit) > 1)], UNIT
    )
    lexicon |= dict.fromkeys(NUMBER_WORDS, NUMBER) | dict.fromkeys(
        SENTENCE_OPENERS, LITERAL
    )
    is_number = pc.utf8_is_numeric(pc.utf8_slice_codeunits(vocabulary, 0, 1))
    shape_kinds = pc.if_else(
        is_number, NUMBER, pc.if_else(pc.utf8_is_title(vocabulary), NAME, LITERAL)
    )
    lexicon_kinds = pa.array(lexicon.values()).take(
        pc.index_in(lower, pa.array(list(lexicon), lower.type))
    )
    kinds = np.asarray(pc.coalesce(lexicon_kinds, shape_kinds), np.uint8)

    # The sharp s uppercases to "SS", so fold it to "ss" to keep the hashes case-insensitive.
    hashes = batches.hash_strings(pc.replace_substring(lower, "ß", "ss"))
    tokens = words.expand(batches.list_array(offsets, codes))
    codes = np.asarray(tokens.values)
    return Tokens(hashes[codes], kinds[codes], np.asarray(tokens.offsets, np.int64))
