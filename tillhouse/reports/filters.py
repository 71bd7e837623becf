"""The dashboard's four optional filters."""

from dataclasses import asdict, dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.parsing import whole_number

CHOICE_COLUMNS = ("store_choice", "dept_choice", "holiday_choice", "size_choice")

_NUMERIC_CHOICE_COLUMNS = {
    "store_id": "store_choice",
    "dept_id": "dept_choice",
    "store_size": "size_choice",
}


@dataclass(frozen=True)
class Filters:
    """Filter values, each named after the column it applies to. ``None`` means All."""

    store_id: int | None = None
    dept_id: int | None = None
    is_holiday: bool | None = None
    store_size: int | None = None

    def matches(self, *subset: str) -> Column:
        """Build a predicate that ANDs the active filters, restricted to ``subset`` if given."""
        predicates = (
            F.col(name) == value
            for name, value in asdict(self).items()
            if value is not None and (not subset or name in subset)
        )
        return reduce(and_, predicates, F.lit(True))


def parse_choices(requests: DataFrame) -> DataFrame:
    """Parse the sidebar's ``CHOICE_COLUMNS`` and add typed filter columns, with null for All.

    A request with an unparseable numeric choice is flagged ``unreadable`` and matches nothing.
    """
    invalid_flags = [
        _is_set(choice_col) & whole_number(choice_col).isNull()
        for choice_col in _NUMERIC_CHOICE_COLUMNS.values()
    ]
    return requests.select(
        "*",
        *(
            whole_number(choice_col).alias(name)
            for name, choice_col in _NUMERIC_CHOICE_COLUMNS.items()
        ),
        F.when(_is_set("holiday_choice"), F.col("holiday_choice") == "True").alias(
            "is_holiday"
        ),
        F.greatest(*invalid_flags).alias("unreadable"),
    )


def _is_set(choice_col: str) -> Column:
    return F.col(choice_col) != "All"
