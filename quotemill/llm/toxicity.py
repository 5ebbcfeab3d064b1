"""Scores toxicity with a string-kernel support vector machine over sentences.

Two sentences are compared by the sum of a subsequence kernel over their pairs of words, so an insult is still
recognised with letters inserted or deleted. The Nyström method approximates that kernel with a few hundred landmark
words. A document is scored on its few most toxic sentences, so its length neither dilutes nor inflates the score.
"""

import random
from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.sql import aggregate, literal
from quotemill.llm import batches
from quotemill.llm.corpus import ID_SQL, DOC_KEY_COLUMNS, DOC_KEY_SQL, TEXT_SQL
from quotemill.llm.sharing import Materializer, workspace
from quotemill.llm.string_kernel import SubsequenceKernel, fit_svm, nystrom_map
from quotemill.operators.joins import broadcast_if_small

# Maximum words per sentence. Longer runs without terminal punctuation are split at this length.
SENTENCE_WORDS = 12

TOP_TOXIC_SENTENCES = 3

# Minimum number of consecutive single letters to treat as one spelled-out word.
MIN_SPELLED_LETTERS = 4

_SAMPLE_ROWS_PER_TASK = 500


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters. At most ``rows_per_class`` texts of each class, toxic and clean, are sampled by hash."""

    rows_per_class: int = 4000
    toxic_landmarks: int = 256
    clean_landmarks: int = 192
    passes: int = 3
    cost: float = 1.0
    kernel: SubsequenceKernel = SubsequenceKernel()


class Sentences(NamedTuple):
    """The ``words`` of each sentence, with per-text offsets: text ``i`` spans sentences ``texts[i]:texts[i + 1]``."""

    words: batches.Words
    texts: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM whose margin is ``bias`` plus, for each word, a weighted sum of its kernel values with the landmarks."""

    kernel: SubsequenceKernel
    landmarks: list[str]
    weights: np.ndarray
    bias: float

    def word_scores(self, words: pa.Array) -> np.ndarray:
        blocks = self.kernel.blocks(words, pa.array(self.landmarks, pa.string()))
        return np.concatenate(
            [[], *(block @ self.weights.astype(np.float32) for block in blocks)]
        )

    def margins(self, sentences: Sentences) -> tuple[np.ndarray, pa.ListArray]:
        """Return each text's margin (``-inf`` if it has no words) and the indices of the top sentences summed into it."""
        (vocabulary, codes, offsets), text_offsets = sentences
        scores = np.bincount(
            batches.offsets_to_run_ids(offsets), self.word_scores(vocabulary)[codes]
        )
        text_ids = batches.offsets_to_run_ids(text_offsets)
        counts = np.minimum(np.diff(text_offsets), TOP_TOXIC_SENTENCES)
        top_ids = np.lexsort([-scores, text_ids])[
            batches.run_indices(text_offsets[:-1], counts)
        ]
        margins = np.where(
            counts > 0,
            self.bias + np.bincount(text_ids[top_ids], scores[top_ids], len(counts)),
            -np.inf,
        )
        return margins, batches.list_array(batches.lengths_to_offsets(counts), top_ids)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each ``doc_id`` with a ``score`` from 0 to 1 and ``predicted``, which is 1 if the score is at least 0.5.

    Every sentence of a text is scored, and the score depends only on the text. A null or blank text scores 0, and
    each row is scored independently, regardless of its id. No shuffle is required.
    """

    def score_batches(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(
            record_batches, 4 * batches.BATCH_BYTES
        ):
            margins, _ = model.margins(split_sentences(batch["text"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": (1 + np.tanh(1.5 * margins)) / 2}
            )

    scored = docs.selectExpr(ID_SQL, TEXT_SQL).mapInArrow(
        score_batches, "doc_id BIGINT, score DOUBLE"
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train a model on the documents that ``labels`` marks, by ``doc_id``, as ``toxic`` (1) or not (0).

    The SVM is fitted on labelled sentences. Each text's label is assigned to its highest-scoring sentences, which
    are the whole text if it is short. Executors reselect those after each fit, and clean examples accumulate across
    passes.

    Null labels and labels without a document are ignored. Identical texts are deduplicated, and count as toxic if
    any copy is. With no toxic examples the model predicts everything as clean.
    """
    with workspace(docs.sparkSession) as materialize:
        sample = _sample_labelled_documents(
            docs, labels, settings.rows_per_class, materialize
        )
        model = _build_initial_model(sample, settings)
        if not model.landmarks:
            return model
        clean: set[str] = set()
        for _ in range(settings.passes):
            examples = _select_most_toxic_sentences(sample, model)
            clean |= {row.sentences for row in examples if not row.toxic}
            hard_negatives = _find_hard_negative_words(
                model, sorted(clean), settings.clean_landmarks // settings.passes
            )
            toxic = sorted({row.sentences for row in examples if row.toxic})
            model = fit_sentences(
                toxic, sorted(clean), [*model.landmarks, *hard_negatives], settings
            )
        return model


def fit_sentences(
    toxic: list[str], clean: list[str], landmarks: list[str], settings: TrainingSettings
) -> ToxicityModel:
    """Fit the SVM in the landmarks' feature space, augmenting the data with an obfuscated copy of each toxic sentence."""
    toxic = [*toxic, *map(_obfuscate_sentence, toxic)]
    kernel = settings.kernel
    landmark_array = pa.array(landmarks, pa.string())
    projection = nystrom_map(kernel.matrix(landmark_array, landmark_array)).astype(
        np.float32
    )
    texts = pa.array([*toxic, *clean], pa.string())
    features = np.zeros((len(texts), len(landmarks)), np.float32)
    for start, stop in batches.balanced_ranges(pc.binary_length(texts), 1 << 17):
        (vocabulary, codes, offsets), text_offsets = split_sentences(texts[start:stop])
        rows = kernel.matrix(vocabulary, landmark_array)
        starts = offsets[text_offsets[:-1]]
        lengths = np.diff(offsets[text_offsets])
        for position in range(lengths.max()):
            features[start:stop][lengths > position] += rows[
                codes[starts[lengths > position] + position]
            ]
    weights, bias = fit_svm(
        features @ projection, np.arange(len(texts)) < len(toxic), settings.cost
    )
    return ToxicityModel(kernel, landmarks, projection @ weights, bias)


def split_sentences(texts: pa.Array) -> Sentences:
    """Split into sentences of lowercase words. Punctuation within a word is removed, so ``f.o.o.l`` becomes ``fool``."""
    raw = batches.split_words(pc.utf8_lower(texts))
    ends_sentence = pc.is_in(
        pc.utf8_slice_codeunits(raw.vocabulary, -1),
        pa.array(list(".!?。"), raw.vocabulary.type),
    )
    stripped = pc.ascii_rtrim(raw.vocabulary, ".,!?").cast(pa.string())
    non_alnum = pc.invert(pc.utf8_is_alnum(stripped))
    stripped = pc.replace_with_mask(
        stripped,
        non_alnum,
        pc.replace_substring_regex(stripped.filter(non_alnum), r"[^\pL\pM\pN]+", ""),
    )
    encoded = stripped.dictionary_encode()
    vocabulary, codes = _merge_spelled_words(
        encoded.dictionary, np.asarray(encoded.indices)[raw.codes], raw.offsets
    )

    bounds = np.union1d(
        np.flatnonzero(np.asarray(ends_sentence)[raw.codes]) + 1, raw.offsets
    )
    n_parts = -(-np.diff(bounds) // SENTENCE_WORDS)
    offsets = np.append(
        np.repeat(bounds[:-1], n_parts)
        + SENTENCE_WORDS * batches.run_indices(0, n_parts),
        len(codes),
    )
    return Sentences(
        batches.Words(vocabulary, codes, offsets), np.searchsorted(offsets, raw.offsets)
    )


def _merge_spelled_words(
    vocabulary: pa.Array, codes: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Replace the first token in a run of single letters with the word that the run spells."""
    letter_indices = np.flatnonzero(
        (np.asarray(pc.utf8_length(vocabulary)) == 1)[codes]
    )
    runs = np.append(
        np.flatnonzero(
            (np.diff(letter_indices, prepend=-2) > 1) | np.isin(letter_indices, offsets)
        ),
        len(letter_indices),
    )
    is_word = np.diff(runs) >= MIN_SPELLED_LETTERS
    merged_words = pc.binary_join(
        batches.list_array(runs, vocabulary.take(codes[letter_indices])).filter(
            is_word
        ),
        "",
    )
    codes[letter_indices[runs[:-1][is_word]]] = len(vocabulary) + np.arange(
        len(merged_words)
    )
    return pa.concat_arrays([vocabulary, merged_words]), codes


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, rows_per_class: int, materialize: Materializer
) -> DataFrame:
    """Sample each class using only ids and hashes, then join back to fetch the sampled texts."""
    valid_labels = labels.filter("toxic IS NOT NULL").selectExpr(
        "doc_id", "int(toxic) != 0 AS toxic"
    )
    labelled = docs.selectExpr("doc_id", *DOC_KEY_SQL).join(valid_labels, "doc_id")
    deduped = materialize(
        aggregate(
            labelled, ["text_hash"], {"doc_key": "min(doc_key)", "toxic": "max(toxic)"}
        )
    )
    toxic, clean = (
        deduped.filter(condition).orderBy("text_hash").limit(rows_per_class)
        for condition in ("toxic", "NOT toxic")
    )
    sample_keys = materialize(toxic.union(clean))
    texts = docs.selectExpr(*DOC_KEY_SQL, TEXT_SQL).join(
        broadcast_if_small(sample_keys), DOC_KEY_COLUMNS
    )
    repartitioned = texts.repartition(
        sample_keys.count() // _SAMPLE_ROWS_PER_TASK + 1, "text_hash"
    )
    return materialize(
        repartitioned.dropDuplicates(["text_hash"]).select("text", "toxic")
    )


def _build_initial_model(
    sample: DataFrame, settings: TrainingSettings
) -> ToxicityModel:
    """Build a model whose landmarks are the words with the highest smoothed log lift in toxic texts, weighted by it."""

    def count_doc_frequencies(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(record_batches):
            (vocabulary, codes, offsets), text_offsets = split_sentences(batch["text"])
            doc_word_pairs = np.asarray(
                pc.unique(
                    batches.offsets_to_run_ids(offsets[text_offsets]) << 32 | codes
                )
            )
            word_codes, is_toxic = (
                doc_word_pairs & 0xFFFFFFFF,
                np.asarray(batch["toxic"])[doc_word_pairs >> 32],
            )
            n_toxic, n_clean = (
                np.bincount(word_codes[mask], minlength=len(vocabulary))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"word": vocabulary, "toxic": n_toxic, "clean": n_clean}
            )

    n_toxic, n_clean = sample.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    counts = sample.mapInArrow(
        count_doc_frequencies, "word STRING, toxic BIGINT, clean BIGINT"
    ).filter("word != ''")
    lift_sql = f"ln((sum(toxic) + 1) / (sum(clean) * {literal((n_toxic + 1) / (n_clean + 1))} + sum(clean) + 1))"
    word_stats = aggregate(
        counts, ["word"], {"lift": lift_sql, "toxic": "sum(toxic)"}
    ).filter("toxic > 0")
    top_words = (
        word_stats.orderBy(F.desc("lift"), "word")
        .limit(settings.toxic_landmarks)
        .collect()
    )
    return ToxicityModel(
        settings.kernel,
        [row.word for row in top_words],
        np.array([row.lift for row in top_words]),
        -1.0,
    )


def _select_most_toxic_sentences(sample: DataFrame, model: ToxicityModel) -> list:
    """Collect the highest-scoring ``sentences`` of each sampled text, with the text's label."""

    def select_sentences(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches.rebatch_by_text_bytes(record_batches):
            (vocabulary, codes, offsets), _ = sentences = split_sentences(batch["text"])
            _, top_ids = model.margins(sentences)
            top_sentences = pc.binary_join(
                batches.list_array(offsets, vocabulary.take(codes)).take(
                    top_ids.values
                ),
                " ",
            )
            joined = pc.binary_join(
                batches.list_array(top_ids.offsets, top_sentences), " "
            )
            yield pa.record_batch({"sentences": joined, "toxic": batch["toxic"]})

    return (
        sample.mapInArrow(select_sentences, "sentences STRING, toxic BOOLEAN")
        .filter("sentences != ''")
        .collect()
    )


def _obfuscate_sentence(sentence: str) -> str:
    """Insert a random letter into each word longer than three characters, to simulate filter evasion."""
    rng = random.Random(sentence)

    def insert_letter(word: str) -> str:
        position = rng.randrange(1, len(word))
        return word[:position] + rng.choice(ascii_lowercase) + word[position:]

    return " ".join(
        insert_letter(word) if len(word) > 3 else word for word in sentence.split(" ")
    )


def _find_hard_negative_words(
    model: ToxicityModel, clean: list[str], limit: int
) -> list[str]:
    """Return the highest-scoring non-landmark words in clean sentences. As landmarks they let the SVM down-weight them."""
    words = batches.split_words(pa.array(clean, pa.string())).vocabulary
    words = words.filter(pc.invert(pc.is_in(words, pa.array(model.landmarks))))
    return words.take(
        np.argsort(-model.word_scores(words), kind="stable")[:limit]
    ).to_pylist()
