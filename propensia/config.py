"""Country settings and training defaults."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class CountrySettings:
    """Key names and default inputs of one supported country."""

    code: str
    individual_id: str = "individual_id"
    household_id: str = "household_id"
    default_feature_list: str = ""
    survey_extension: str = ".csv"


# Supported countries with their default curated feature list and the file
# type their survey export arrives in (Sweden: tab-separated .txt, Norway:
# comma-separated .csv).
COUNTRIES = {
    "se": CountrySettings("se", default_feature_list="se_default", survey_extension=".txt"),
    "no": CountrySettings("no", default_feature_list="no_default", survey_extension=".csv"),
}

# Model families: logistic regression and gradient-boosted trees.
MODEL_TYPES = ("lr", "xgb")
PROBLEM_TYPES = ("classification", "regression")

DEFAULT_TEST_RATIO = 0.2
DEFAULT_VIF_THRESHOLD = 10.0
DEFAULT_N_FEATURES = 10
DEFAULT_SPLIT_SEED = 42
DEFAULT_MAX_LEVELS = 50
N_DECILES = 10

# Upper bound on rows of the small control tables (feature lists, target
# definitions) that are read to the driver.
MAX_CONTROL_ROWS = 100_000


def check_country(country: str) -> CountrySettings:
    """Lower-case ``country`` and return its settings; raise for unsupported codes."""
    if not isinstance(country, str):
        raise ValueError(f"country must be a string, got {country!r}")
    code = country.lower()
    if code not in COUNTRIES:
        raise ValueError(f"Unsupported country {country!r}; choose one of {sorted(COUNTRIES)}")
    return COUNTRIES[code]


def check_model_type(model_type: str) -> str:
    if model_type not in MODEL_TYPES:
        raise ValueError(f"Unsupported model_type {model_type!r}; choose one of {list(MODEL_TYPES)}")
    return model_type


def check_problem_type(problem_type: str) -> str:
    if problem_type not in PROBLEM_TYPES:
        raise ValueError(
            f"Unsupported problem_type {problem_type!r}; choose 'classification' or 'regression'"
        )
    return problem_type
