"""Allowed values and thresholds used to validate and score surveys."""

from __future__ import annotations

from dataclasses import dataclass

# Allowed protection statuses and success flags in metadata.
FISHED = "Fished"
NO_TAKE = "No-Take"
STATUSES = (FISHED, NO_TAKE, "I", "II", "III", "IV", "V", "VI")
SUCCESS = "TRUE"
FLAGS = (SUCCESS, "FALSE")

# Placeholders for missing values.
UNKNOWN_OBSERVER = "Unknown"
UNKNOWN_DEPTH = 0.0

# Large-bodied carnivores must belong to this class and to none of these orders.
RAY_FINNED_CLASS = "Actinopterygii"
EXCLUDED_ORDERS = (
    "Anguilliformes",
    "Ophidiiformes",
    "Notacanthiformes",
    "Tetraodontiformes",
    "Syngnathiformes",
    "Synbranchiformes",
    "Stomiiformes",
    "Siluriformes",
    "Saccopharyngiformes",
    "Osmeriformes",
    "Osteoglossiformes",
    "Lophiiformes",
    "Lampriformes",
    "Beloniformes",
    "Zeiformes",
)


@dataclass(frozen=True)
class SurveyStandard:
    """The settings of the standard that a survey programme can override."""

    statuses: tuple[str, ...] = STATUSES
    # The length flag on every sample of a campaign whose lengths were never uploaded. The
    # conventional value is not itself an allowed flag; 'FALSE' also exempts unmeasured campaigns.
    not_uploaded_flag: str = "No"
    # A large-bodied carnivore is strictly above both thresholds.
    carnivore_trophic_level: float = 2.8
    large_body_cm: float = 40.0
    excluded_orders: tuple[str, ...] = EXCLUDED_ORDERS


STANDARD = SurveyStandard()
