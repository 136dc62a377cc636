"""Column roles of the two aptitude-test layouts and the model constants.

Every operator takes its column names from here (or from arguments that default
to these), so a layout change is a data change, not a code change.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Shared identity columns of a sitting row.
ID_COLUMNS = ("test_id", "primary_key", "age", "test_date")

# Small constant used in every ratio of the feature set.
EPS = 1e-6

# Person id that a legacy import gave to unrelated sittings; it is kept as one
# person, but it is the reason every per-person step is skew-safe.
PLACEHOLDER_PERSON = "K0000000000000000"

# The ten list statistics, in output order.
LIST_STATS = ("mean", "std", "min", "max", "median", "count", "nan_count", "cv", "sum", "non_nan_count")
COUNT_STATS = ("count", "nan_count", "non_nan_count")


@dataclass(frozen=True)
class Contrast:
    """A Stroop-style subtest: aligned code lists and a time list.

    ``condition``/``response`` name the lists for the two-list layout; for the
    single-code layout only ``condition`` is set and the code sets carry both
    condition and correctness.
    """

    prefix: str
    condition: str
    time: str
    response: str | None = None
    congruent: tuple[int, ...] = (1,)
    incongruent: tuple[int, ...] = (2,)
    correct_congruent: tuple[int, ...] = (1,)
    correct_incongruent: tuple[int, ...] = (1,)


@dataclass(frozen=True)
class Layout:
    """Column roles of one test type."""

    test: str
    scores: tuple[str, ...]
    time_lists: tuple[str, ...]
    code_lists: tuple[str, ...]
    contrast: Contrast
    # list -> codes that mark a wrong answer
    error_lists: dict[str, tuple[int, ...]] = field(default_factory=dict)

    @property
    def lists(self) -> tuple[str, ...]:
        """All trial lists in natural column order."""
        return tuple(sorted(self.time_lists + self.code_lists, key=_natural_key))

    @property
    def columns(self) -> tuple[str, ...]:
        """Every non-identity column: scores first, then lists."""
        return self.scores + self.lists

    def feature_names(self) -> list[str]:
        """Names of the per-sitting features, in output order."""
        names = list(self.scores)
        names += [f"{c}_{s}" for c in self.lists for s in LIST_STATS]
        names += [f"{self.contrast.prefix}_{s}" for s in CONTRAST_OUTPUTS]
        names += [f"{c}_incorrect_ratio" for c in self.error_lists]
        return names


def _natural_key(name: str):
    parts = name[1:].replace("_", " ").split()
    return (name[0],) + tuple(int(p) for p in parts)


CONTRAST_OUTPUTS = ("stroop_delta", "con_accuracy", "incon_accuracy", "total_accuracy")

A = Layout(
    test="A",
    scores=("a6_1", "a7_1", "a8_1", "a8_2", "a9_1", "a9_2", "a9_3", "a9_4", "a9_5"),
    time_lists=("a1_4", "a2_4", "a3_7", "a4_5", "a5_3"),
    code_lists=(
        "a1_1", "a1_2", "a1_3", "a2_1", "a2_2", "a2_3",
        "a3_1", "a3_2", "a3_3", "a3_4", "a3_5", "a3_6",
        "a4_1", "a4_2", "a4_3", "a4_4", "a4_6", "a4_7",
        "a5_1", "a5_2", "a5_4", "a5_5", "a5_6", "a5_7",
    ),
    # A4: condition 1 congruent / 2 incongruent, response 1 correct.
    contrast=Contrast(prefix="a4", condition="a4_1", response="a4_3", time="a4_5"),
)

B = Layout(
    test="B",
    scores=("b9_1", "b9_2", "b9_3", "b9_4", "b9_5", "b10_1", "b10_2", "b10_3", "b10_4", "b10_5", "b10_6"),
    time_lists=("b1_2", "b2_2", "b3_2", "b4_2", "b5_2"),
    code_lists=("b1_1", "b1_3", "b2_1", "b2_3", "b3_1", "b4_1", "b5_1", "b6", "b7", "b8"),
    # B4: codes 1-2 congruent, 3-6 incongruent; odd codes are correct.
    contrast=Contrast(
        prefix="b4", condition="b4_1", time="b4_2",
        congruent=(1, 2), incongruent=(3, 4, 5, 6),
        correct_congruent=(1,), correct_incongruent=(3, 5),
    ),
    # Wrong-answer codes per B code list: 2 and 4 in b1_3 and b2_3, else 2.
    error_lists={
        "b1_1": (2,), "b1_3": (2, 4), "b2_1": (2,), "b2_3": (2, 4), "b3_1": (2,),
        "b5_1": (2,), "b6": (2,), "b7": (2,), "b8": (2,),
    },
)

LAYOUTS = {"A": A, "B": B}

# Scores summed into the risk index; the mean always divides by all sixteen.
RISK_INDEX_SCORES = ("a9_1", "a9_2", "a9_3", "a9_4", "a9_5",
                     "b9_1", "b9_2", "b9_3", "b9_4", "b9_5",
                     "b10_1", "b10_2", "b10_3", "b10_4", "b10_5", "b10_6")

# Pairwise score products: output name -> (left, right).
RISK_PRODUCTS = {
    "risk_impulse_x_rule_violation": ("a9_2", "a9_5"),
    "risk_impulse_x_risk_taking": ("b9_2", "b10_2"),
    "risk_antisocial_x_aggressive": ("b9_3", "b10_6"),
}

# Values carried from a person's previous sitting, in output order.
LAG_VALUES = ("test_date_numeric", "age", "a1_2_mean", "a1_3_mean", "a1_4_mean", "a6_1", "a7_1",
              "b1_1_mean", "b6_mean", "b7_mean", "b10_1", "b10_2")

# Differences against the previous sitting: output name -> value.
DELTA_VALUES = {"age_delta": "age", "a1_2_mean_delta": "a1_2_mean", "b10_1_delta": "b10_1"}

PROFILE_COLUMNS = ("pk_test_count", "pk_first_test_date", "pk_last_test_date", "pk_mean_age",
                   "pk_min_age", "pk_max_age", "pk_test_duration", "pk_age_range",
                   "pk_a_test_count", "pk_b_test_count")

# Stored model score columns, and the blend weights shipped with the scorer.
MODEL_COLUMNS = ("gbm_classifier", "gbm_regressor", "coarse_classifier")
SHIPPED_WEIGHTS = {"gbm_classifier": 0.5474, "coarse_classifier": 0.3271, "gbm_regressor": 0.1256}
# The alternative weight set, compared as blend candidate "notebook".
NOTEBOOK_WEIGHTS = {"gbm_classifier": 0.7792, "coarse_classifier": 0.1612, "gbm_regressor": 0.0597}

# First year of the validation split.
VALIDATION_FROM_YEAR = 2022

# Reliability / calibration-error bins.
ECE_BINS = 15


def history_feature_names() -> list[str]:
    """Names of the cross-sitting features added after the join, in output order."""
    return ([f"prev_{v}" for v in LAG_VALUES] + ["test_gap_time"] + list(DELTA_VALUES)
            + list(RISK_PRODUCTS) + ["risk_index_sum", "risk_index_mean"] + list(PROFILE_COLUMNS))


def wide_feature_names() -> list[str]:
    """All 508 feature names of the labelled / scoring table."""
    return A.feature_names() + B.feature_names() + history_feature_names()
