"""Column and table definitions for the registration feed and the star schema built from it."""

from dataclasses import dataclass

UNKNOWN = "Unknown"

# Columns of a yearly source file. Older files use DATE_ALIAS as the date column name.
LABEL_COLUMNS = ("type", "maker", "model", "colour", "fuel", "state")
SOURCE_COLUMNS = ("date_reg", *LABEL_COLUMNS)
REQUIRED_COLUMNS = ("date_reg", "maker", "model", "state")
OPTIONAL_COLUMNS = ("colour", "fuel", "type")
DATE_ALIAS = "date"

SOURCE_SCHEMA = ", ".join(f"{name} STRING" for name in SOURCE_COLUMNS)
FEED_SCHEMA = f"file_year INT, {SOURCE_SCHEMA}"
EDITION_SCHEMA = f"file_year INT, issued_on DATE, {SOURCE_SCHEMA}"


@dataclass(frozen=True)
class Dimension:
    """A dimension table definition: a surrogate key followed by the `attributes` columns."""

    name: str
    attributes: tuple[str, ...]

    @property
    def table(self) -> str:
        return f"dim_{self.name}"

    @property
    def key(self) -> str:
        return f"{self.name}_key"


CALENDAR = Dimension(
    "date",
    (
        "full_date",
        "year",
        "quarter",
        "quarter_name",
        "month_number",
        "month_name",
        "month_year",
        "month_year_sort",
        "day_of_month",
        "day_name",
        "is_weekend",
    ),
)
MODEL = Dimension("model", ("maker", "model"))
STATE = Dimension("state", ("state",))
COLOUR = Dimension("colour", ("colour",))
FUEL = Dimension("fuel", ("fuel",))

LABEL_DIMENSIONS = (MODEL, STATE, COLOUR, FUEL)
DIMENSIONS = (CALENDAR, *LABEL_DIMENSIONS)

FACT_TABLE = "fact_registration"
FACT_KEYS = tuple(dimension.key for dimension in DIMENSIONS)
FACT_COLUMNS = ("registration_key", *FACT_KEYS, "registration_count")

# Label columns loaded into the warehouse. With the date, they define the rolled-up fact's grain.
FACT_LABEL_COLUMNS = tuple(
    name for dimension in LABEL_DIMENSIONS for name in dimension.attributes
)
DAILY_GRAIN = ("date_reg", *FACT_LABEL_COLUMNS)

# Primary key of each of the six warehouse tables, in write order.
PRIMARY_KEYS = {dimension.table: dimension.key for dimension in DIMENSIONS} | {
    FACT_TABLE: "registration_key"
}
