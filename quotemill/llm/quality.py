"""Quality rules with adaptive thresholds per language and source, using only Spark SQL."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.sql import aggregate, assign, literal
from quotemill.llm import quantile_sketch
from quotemill.llm.corpus import DOC_KEY_COLUMNS, DOC_KEY_SQL, exclude_documents
from quotemill.llm.sharing import materialize
from quotemill.operators.joins import join_with_salting

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
WINDOW_WORDS = 5

GROUP_COLUMNS = ["lang", "source"]
COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_QUARTILES = {"lower": 0.25, "upper": 0.75}


@dataclass(frozen=True)
class Signal:
    """A ratio of text counts, checked for high outliers within a group, and also for low outliers if ``two_sided``.

    ``least_spread`` is a floor on the group's interquartile range, since many signals are 0 in most documents.
    """

    sql: str
    least_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": Signal("word_chars / n_words", 0.5, two_sided=True),
    "symbols": Signal("n_symbols / n_words", 0.03),
    "duplicate_lines": Signal("n_dup_lines / n_lines", 0.15),
    "stutter": Signal("n_stutters / n_words", 0.03),
    "capitals": Signal("n_capitals / word_chars", 0.04),
    "non_letters": Signal("n_non_letters / word_chars", 0.04),
}


def evaluate_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return each document's ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``failed_signals``.

    The base rule rejects texts under ten words, including null and empty ones, and texts with over 20% of their words
    in repeated five-word windows. Any other text is kept unless a signal is more than ``iqr_multiplier`` interquartile
    ranges beyond the quartiles of its ``lang`` and ``source``, so nothing is dropped from a clean source. A value equal
    to the threshold passes. The multiplier is scaled up for short texts, whose ratios have higher variance.

    A null language or source is treated as an empty string. Duplicate rows are each counted and get the same result.
    """
    return _apply_quality_rules(docs, signals, iqr_multiplier).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "failed_signals"
    )


def filter_quality(
    docs: DataFrame,
    signals: Mapping[str, Signal] = SIGNALS,
    iqr_multiplier: float = 3.0,
) -> DataFrame:
    """Return the documents that pass ``evaluate_quality``, with all their columns."""
    return exclude_documents(
        docs, _apply_quality_rules(docs, signals, iqr_multiplier).filter("NOT kept")
    )


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Compute the counts used by the quality rules in a single pass, without a shuffle."""
    group_exprs = [f"coalesce({name}, '') AS {name}" for name in GROUP_COLUMNS]
    texts = docs.selectExpr(
        "doc_id", *DOC_KEY_SQL, *group_exprs, "coalesce(text, '') AS text"
    )
    split_exprs = {
        "words": f"array_remove(split(text, r'[{_WHITESPACE_CHARS}]+'), '')",
        "lines": f"filter(split(text, '\\n'), line -> line RLIKE r'[^{_WHITESPACE_CHARS}]')",
    }
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "n_repeat_words",
        "n_lines": "size(lines)",
        "n_stutters": "size(array_remove(zip_with(words, slice(words, 2, size(words)), (a, b) -> a <=> b), false))",
        "n_capitals": r"regexp_count(text, r'\p{Lu}')",
        "n_non_letters": rf"regexp_count(text, r'[^\p{{L}}\p{{M}}{_WHITESPACE_CHARS}]')",
    }
    metrics = _count_repeat_words(assign(texts, split_exprs))
    metrics = metrics.selectExpr(
        "doc_id",
        *DOC_KEY_COLUMNS,
        *GROUP_COLUMNS,
        *(f"bigint({sql}) AS {name}" for name, sql in count_exprs.items()),
    )
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    return assign(metrics, {"base_failed": base_failed})


def sketch_signals(
    metrics: DataFrame, signals: Mapping[str, Signal] = SIGNALS
) -> DataFrame:
    """Build quantile sketches of word count and each signal per language and source, for texts passing the base rule."""
    signal_exprs = {"n_words": "n_words"} | {
        name: signal.sql for name, signal in signals.items()
    }
    stack_args = ", ".join(
        f"{literal(name)}, double({sql})" for name, sql in signal_exprs.items()
    )
    stacked = metrics.filter("NOT base_failed").selectExpr(
        *GROUP_COLUMNS, f"stack({len(signal_exprs)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketch(stacked, [*GROUP_COLUMNS, "signal"], "value")


def group_quartiles(sketches: DataFrame, prior_weight: int = 50) -> DataFrame:
    """Return ``usual``, a map from each signal to its ``lower`` and ``upper`` quartiles, per language and source.

    Quartiles are smoothed toward a language-wide prior worth ``prior_weight`` documents, so that a tiny source does
    not set its own thresholds.
    """
    language_keys = ["lang", "signal"]
    priors = {f"prior_{name}": probability for name, probability in _QUARTILES.items()}
    language_quartiles = quantile_sketch.estimate_quantiles(
        quantile_sketch.merge(sketches, language_keys), language_keys, priors
    ).drop("n")
    source_quartiles = materialize(
        quantile_sketch.estimate_quantiles(
            sketches, [*GROUP_COLUMNS, "signal"], _QUARTILES
        ),
        "quartiles",
    )
    smoothed = ", ".join(
        f"(n * {q} + {prior_weight} * prior_{q}) / (n + {prior_weight}) AS {q}"
        for q in _QUARTILES
    )
    quartile_map = f"map_from_entries(collect_list(struct(signal, struct({smoothed}))))"
    return aggregate(
        join_with_salting(
            source_quartiles, language_quartiles, language_keys, ["source"]
        ),
        GROUP_COLUMNS,
        {"usual": quartile_map},
    )


def _apply_quality_rules(
    docs: DataFrame, signals: Mapping[str, Signal], iqr_multiplier: float
) -> DataFrame:
    metrics = materialize(compute_quality_counts(docs), "measures")
    quartiles = materialize(
        group_quartiles(sketch_signals(metrics, signals)), "thresholds"
    )
    scaled_multiplier = f"{literal(float(iqr_multiplier))} * sqrt(greatest(1, usual['n_words'].lower / n_words))"
    violations = []
    for name, signal in signals.items():
        lower, upper = (f"usual[{literal(name)}].{quartile}" for quartile in _QUARTILES)
        value = f"({signal.sql})"
        excess = (
            f"greatest({value} - {upper}, {lower} - {value})"
            if signal.two_sided
            else f"{value} - {upper}"
        )
        max_excess = f"{scaled_multiplier} * greatest({upper} - {lower}, {literal(signal.least_spread)})"
        violations.append(
            f"if(NOT base_failed AND {excess} > {max_excess}, {literal(name)}, NULL)"
        )
    failed_signals = f"if(base_failed, array(), array_compact(array({', '.join([*violations, 'string(NULL)'])})))"
    evaluated = assign(
        join_with_salting(metrics, quartiles, GROUP_COLUMNS, DOC_KEY_COLUMNS),
        {"failed_signals": failed_signals},
    )
    return assign(evaluated, {"kept": "NOT base_failed AND size(failed_signals) = 0"})


def _count_repeat_words(texts: DataFrame) -> DataFrame:
    """Add ``n_repeat_words`` in O(n log n) by sorting each text's window hashes so that duplicates are adjacent."""
    num_windows = f"greatest(size(words) - {WINDOW_WORDS - 1}, 0)"
    shifted = ", ".join(
        f"slice(words, {offset + 1}, {num_windows})" for offset in range(WINDOW_WORDS)
    )
    steps = {
        "windows": f"transform(arrays_zip({shifted}), window -> xxhash64(window))",
        "ranked": """if(size(array_distinct(windows)) = size(windows), array(),
            sort_array(transform(windows, (hash, place) -> named_struct('hash', hash, 'place', place))))""",
        "repeats": """sort_array(array_distinct(flatten(zip_with(ranked, slice(ranked, 2, size(ranked)),
            (this, next) -> if(this.hash = next.hash, array(this.place, next.place), array())))))""",
        "n_repeat_words": f"""aggregate(zip_with(repeats, slice(repeats, 2, size(repeats)),
            (this, next) -> least(next - this, {WINDOW_WORDS})), 0, (total, covered) -> total + covered)""",
    }
    for name, sql in steps.items():
        texts = assign(texts, {name: sql})
    return texts
