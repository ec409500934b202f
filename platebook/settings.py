"""Configuration options and defaults for loads and reports."""

from collections.abc import Iterator
from dataclasses import dataclass
from enum import Enum


@dataclass(frozen=True)
class YearRange:
    """A range of calendar years from `first` to `last`, inclusive."""

    first: int
    last: int

    def __post_init__(self) -> None:
        if not 1 <= self.first <= self.last <= 9999:
            raise ValueError(f"{self} is not a range of calendar years")

    def __iter__(self) -> Iterator[int]:
        return iter(range(self.first, self.last + 1))

    def __str__(self) -> str:
        return f"{self.first}-{self.last}"


class Grain(Enum):
    """The level of detail of a fact table row."""

    ROLLED_UP = "rolled-up"
    TRANSACTION = "transaction"


DEFAULT_YEARS = YearRange(2019, 2026)

# The maker that the report compares with the market, and the model that it drills through to.
FOCUS_MAKER = "Tavrino"
FOCUS_MODEL = "Quillo"

# Non-geographic values of the state column: included in totals but excluded from the map.
SALES_CHANNELS = ("Dealer Portal",)

# Fuel labels that start with one of these prefixes are grouped under that prefix in reports.
FUEL_FAMILIES = ("Hybrid",)
