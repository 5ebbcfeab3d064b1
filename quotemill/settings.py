"""Feature settings, validated on construction so invalid values fail before any job starts."""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum
from typing import Any, ClassVar

# Fill method names. Placeholders are accepted but are no-ops; use ``Curve`` for actual curve fitting.
NO_FILL = "None"
NEIGHBOUR_FILLS = ("ffill", "bfill", "linear")
PLACEHOLDER_FILLS = ("cubic_spline", "b_spline", "Chebyshev", "radial_basis_function")

RETURN_KINDS = ("percent", "log")

# Default window sizes, in rows, for moving averages and rolling volatility.
DEFAULT_WINDOWS = (20, 50, 200, 365, 730)


class Curve(Enum):
    """A family of smooth curves that can be fitted to a series to fill its gaps."""

    CUBIC_SPLINE = "cubic_spline"
    B_SPLINE = "b_spline"
    CHEBYSHEV = "chebyshev"
    RADIAL_BASIS = "radial_basis"


def require_positive_int(name: str, value: Any) -> None:
    """Raise ValueError unless ``value`` is a positive integer."""
    if isinstance(value, bool) or not isinstance(value, int) or value < 1:
        raise ValueError(f"{name} must be a whole number from 1 up, not {value!r}")


def require_fill_method(method: Any) -> None:
    """Raise ValueError for an unknown fill method. Names must match exactly, including case."""
    valid_methods = (NO_FILL, *NEIGHBOUR_FILLS, *PLACEHOLDER_FILLS)
    if not isinstance(method, Curve) and method not in valid_methods:
        raise ValueError(
            f"unknown fill method {method!r}; choose from {list(valid_methods)}"
        )


def require_return_kinds(kinds: Sequence[str]) -> None:
    """Raise ValueError unless ``kinds`` is a sequence containing only ``percent`` or ``log``."""
    if isinstance(kinds, str) or any(kind not in RETURN_KINDS for kind in kinds):
        raise ValueError(
            f"returns must be a list drawn from {list(RETURN_KINDS)}, not {kinds!r}"
        )


@dataclass(frozen=True)
class RollingWindowStat:
    """A statistic over the last ``window_size`` rows; null with fewer than ``min_samples`` non-null values.

    Windows are measured in rows, not days. Nulls count towards the window size but not ``min_samples``.
    """

    window_size: int
    min_samples: int = 1

    stat: ClassVar[str]
    marker: ClassVar[str]

    def __post_init__(self) -> None:
        require_positive_int("window_size", self.window_size)
        require_positive_int("min_samples", self.min_samples)
        if self.min_samples > self.window_size:
            raise ValueError(
                f"min_samples {self.min_samples} does not fit a window of {self.window_size}"
            )

    @property
    def suffix(self) -> str:
        """The suffix appended to the source column name."""
        return f"{self.marker}_{self.window_size}d"


class MovingAverage(RollingWindowStat):
    """The mean over a trailing window."""

    stat = "mean"
    marker = "ma"


class RollingStd(RollingWindowStat):
    """The sample standard deviation over a trailing window. Requires at least two values."""

    stat = "std"
    marker = "rolling_std"


class RollingVar(RollingWindowStat):
    """The sample variance over a trailing window. Requires at least two values."""

    stat = "var"
    marker = "rolling_var"


def rolling_stats(
    window_size: int, stats: Sequence[str] = ("std", "var"), min_samples: int = 1
) -> tuple[RollingWindowStat, ...]:
    """Return the requested statistics for one window, deduplicated and with standard deviation first."""
    supported_stats = (
        RollingStd(window_size, min_samples),
        RollingVar(window_size, min_samples),
    )
    if not isinstance(stats, list | tuple) or any(
        stat not in ("std", "var") for stat in stats
    ):
        raise ValueError(
            f"stats must be a list drawn from ['std', 'var'], not {stats!r}"
        )
    return tuple(measure for measure in supported_stats if measure.stat in stats)


@dataclass(frozen=True)
class Ewma:
    """An exponentially weighted moving average, with decay set by ``alpha``, ``span`` or ``half_life``.

    With ``adjust``, the result is the weighted mean of all values up to the current row; otherwise the recursive
    formula is used. Null inputs produce null and still decay earlier weights unless ``ignore_nulls`` is set.
    """

    alpha: float | None = None
    span: float | None = None
    half_life: float | None = None
    adjust: bool = True
    ignore_nulls: bool = False
    min_samples: int = 1

    def __post_init__(self) -> None:
        name, value = self._decay_setting()
        if (
            isinstance(value, bool)
            or not isinstance(value, int | float)
            or not math.isfinite(value)
        ):
            raise ValueError(f"{name} must be a finite number, not {value!r}")
        in_range, expected_range = {
            "alpha": (0 < value <= 1, "above 0 and at most 1"),
            "span": (value >= 1, "at least 1"),
            "half_life": (value > 0, "above 0"),
        }[name]
        if not in_range:
            raise ValueError(f"{name} must be {expected_range}, not {value!r}")
        require_positive_int("min_samples", self.min_samples)

    def _decay_setting(self) -> tuple[str, float]:
        decay_params = {
            "alpha": self.alpha,
            "span": self.span,
            "half_life": self.half_life,
        }
        provided = [
            (name, value) for name, value in decay_params.items() if value is not None
        ]
        if len(provided) != 1:
            raise ValueError(
                f"give exactly one of alpha, span and half_life, not {len(provided)}"
            )
        return provided[0]

    @property
    def rate(self) -> float:
        """The smoothing factor. Earlier weights decay by a factor of ``1 - rate`` per row."""
        if self.span is not None:
            return 2 / (self.span + 1)
        if self.half_life is not None:
            return -math.expm1(-math.log(2) / self.half_life)
        return float(self.alpha)

    @property
    def suffix(self) -> str:
        """The suffix appended to the source column name, e.g. ``ewma_alpha_0_1``."""
        return self.title.replace(".", "_")

    @property
    def title(self) -> str:
        """The column suffix used in wide tables, e.g. ``ewma_alpha_0.1``."""
        name, value = self._decay_setting()
        return f"ewma_{'hl' if name == 'half_life' else name}_{value}"


Measure = RollingWindowStat | Ewma

# Default EWMA decay settings.
DEFAULT_EWMAS = (Ewma(alpha=0.1), Ewma(span=20), Ewma(half_life=10))


def require_distinct_names(measures: Sequence[Measure]) -> None:
    """Raise ValueError if output column names collide, e.g. for measures that differ only in ``min_samples``."""
    duplicates = [
        suffix
        for suffix, count in Counter(m.suffix for m in measures).items()
        if count > 1
    ]
    if duplicates:
        raise ValueError(f"the settings would give the columns {duplicates} twice")


@dataclass(frozen=True)
class FeatureSettings:
    """Settings for a feature pipeline run. An empty list disables the corresponding stage."""

    fill: str | Curve = "ffill"
    flag_nulls: bool = True
    drop_incomplete: bool = False
    moving_averages: Sequence[MovingAverage] = tuple(
        MovingAverage(size) for size in DEFAULT_WINDOWS
    )
    ewmas: Sequence[Ewma] = DEFAULT_EWMAS
    returns: Sequence[str] = ("log",)
    rolling: Sequence[RollingStd | RollingVar] = tuple(
        RollingStd(size) for size in DEFAULT_WINDOWS
    )

    def __post_init__(self) -> None:
        require_fill_method(self.fill)
        require_return_kinds(self.returns)
        stage_types = {
            "moving_averages": MovingAverage,
            "ewmas": Ewma,
            "rolling": RollingStd | RollingVar,
        }
        for stage, expected_type in stage_types.items():
            if not all(
                isinstance(measure, expected_type) for measure in getattr(self, stage)
            ):
                raise ValueError(
                    f"{stage} holds a setting of the wrong type; from_dict reads plain values"
                )
        require_distinct_names([*self.moving_averages, *self.ewmas, *self.rolling])

    def require_no_look_ahead(self) -> None:
        """Raise ValueError unless stored rows can be updated incrementally without looking ahead to later rows."""
        if not self.flag_nulls or self.fill not in ("ffill", NO_FILL):
            raise ValueError(
                "a table can only be kept current with null flags and a forward fill or none"
            )

    @classmethod
    def from_dict(cls, config: Mapping[str, Any]) -> "FeatureSettings":
        """Parse settings from a JSON-style mapping. Missing or null entries use the defaults.

        For example ``{"fill": "linear", "moving_averages": [[7, 4]], "ewmas": [{"span": 12}],
        "rolling": [{"window_size": 30, "stats": ["std"]}]}``. Specify a curve as ``{"fill": {"curve": name}}``.
        """
        parsers = {
            "fill": lambda fill: (
                Curve(fill.get("curve")) if isinstance(fill, Mapping) else fill
            ),
            "moving_averages": lambda pairs: tuple(
                MovingAverage(*pair) for pair in pairs
            ),
            "ewmas": lambda entries: tuple(Ewma(**entry) for entry in entries),
            "rolling": lambda entries: tuple(
                stat for entry in entries for stat in rolling_stats(**entry)
            ),
        }
        provided = {name: value for name, value in config.items() if value is not None}
        try:
            return cls(
                **provided
                | {
                    name: parse(provided[name])
                    for name, parse in parsers.items()
                    if name in provided
                }
            )
        except TypeError as error:
            raise ValueError(f"malformed feature settings: {error}") from error
