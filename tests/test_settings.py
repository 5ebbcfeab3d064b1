import pytest

from quotemill.plans.sweeps import sweep_moving_averages
from quotemill.settings import (
    Curve,
    Ewma,
    FeatureSettings,
    MovingAverage,
    RollingStd,
    RollingVar,
    rolling_stats,
)
from tests.support import INF, NAN, collect_columns, make_daily_df


@pytest.mark.parametrize(
    "plain",
    [
        {"fill": "chebyshev"},
        {"fill": "ffill "},
        {"fill": {"curve": "wavelet"}},
        {"returns": ["simple"]},
        {"returns": "log"},
        {"moving_averages": [[0, 1]]},
        {"moving_averages": [[3, 0]]},
        {"moving_averages": [[3, 4]]},
        {"moving_averages": [[3, 1], [3, 2]]},
        {"moving_averages": [3]},
        {"ewmas": [0.1]},
        {"ewmas": [{}]},
        {"ewmas": [{"alpha": 0.1, "span": 3}]},
        *({"ewmas": [{"alpha": alpha}]} for alpha in (0, 1.5, True, NAN, "0.1")),
        {"ewmas": [{"span": 0.5}]},
        {"ewmas": [{"span": INF}]},
        {"ewmas": [{"half_life": 0}]},
        {"ewmas": [{"span": 3}, {"span": 3, "adjust": False}]},
        {"ewmas": [{"span": 3, "bias": True}]},
        {"rolling": [{}]},
        {"rolling": [{"window_size": 0, "stats": []}]},
        {"rolling": [{"window_size": 2.5}]},
        *(
            {"rolling": [{"window_size": 3, "stats": stats}]}
            for stats in ("std", ["mean"], None)
        ),
        {"unknown_stage": []},
    ],
    ids=str,
)
def test_invalid_settings_are_rejected(plain):
    with pytest.raises(ValueError):
        FeatureSettings.from_dict(plain)


def test_from_dict_parses_settings():
    config = {
        "fill": {"curve": "b_spline"},
        "moving_averages": [(7, 4)],
        "ewmas": [],
        "returns": None,
        "rolling": [{"window_size": 30}],
    }
    assert FeatureSettings.from_dict(config) == FeatureSettings(
        Curve.B_SPLINE,
        moving_averages=(MovingAverage(7, 4),),
        ewmas=(),
        rolling=(RollingStd(30), RollingVar(30)),
    )


def test_stage_rejects_wrong_setting_type():
    with pytest.raises(ValueError, match="wrong type"):
        FeatureSettings(rolling=[MovingAverage(3)])


def test_equivalent_ewma_decays_have_same_rate_and_distinct_suffixes():
    ewmas = Ewma(alpha=0.5), Ewma(span=3), Ewma(half_life=1)
    assert [ewma.rate for ewma in ewmas] == pytest.approx([0.5] * 3)
    assert [ewma.suffix for ewma in ewmas] == [
        "ewma_alpha_0_5",
        "ewma_span_3",
        "ewma_hl_1",
    ]


def test_rolling_stats_are_deduplicated_with_std_first():
    assert rolling_stats(5, ["var", "std", "var"]) == (RollingStd(5), RollingVar(5))


def test_sweep_handles_large_number_of_settings(spark):
    columns = (
        "id AS setting_id",
        "'moving_average' AS stage",
        "int(id) AS window_size",
        "1 AS min_samples",
    )
    result = sweep_moving_averages(
        make_daily_df(spark, "price", a=[1, 3]),
        spark.range(1, 2002).selectExpr(*columns),
    )
    assert (
        collect_columns(result, ["quote_date", "setting_id"])["price_ma"]
        == [1] * 2001 + [3] + [2] * 2000
    )
