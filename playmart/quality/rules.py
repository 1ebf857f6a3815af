"""Row-level quality rules.

A row violates a rule when the rule's predicate is true. A null result is not a violation.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from playmart.functions.sql import is_in
from playmart.functions.times import format_timestamp
from playmart.warehouse.schema import ARTISTS, SONGPLAYS, SONGS, TIME, USERS


@dataclass(frozen=True)
class Rule:
    """``violated`` is a SQL predicate on a row; ``evidence`` renders the offending value as text."""

    violated: str
    evidence: str = "cast(NULL AS string)"


# Rules keyed by table name, then by the check name used in reports.
RulesByTable = Mapping[str, Mapping[str, Rule]]


def not_null(column: str) -> Rule:
    """Require a column to be non-null. Empty strings are allowed."""
    return Rule(f"{column} IS NULL")


def in_year(column: str, year: int) -> Rule:
    """Require a timestamp or date column to fall within a calendar year."""
    return Rule(f"year({column}) != {year}", format_timestamp(column))


def in_range(column: str, min_value: float, max_value: float) -> Rule:
    """Require a numeric column to be between ``min_value`` and ``max_value``, inclusive."""
    return Rule(
        f"{column} NOT BETWEEN {min_value} AND {max_value}", f"cast({column} AS string)"
    )


def not_before_week(week_col: str, year_col: str, first_week: int, year: int) -> Rule:
    """Require rows in calendar year ``year`` to have an ISO week of at least ``first_week``."""
    return Rule(
        f"{week_col} < {first_week} AND {year_col} = {year}",
        f"cast({week_col} AS string)",
    )


def accepted_values(
    values_by_column: Mapping[str, Sequence[str]],
    violated_by: Literal["all", "any"] = "all",
) -> Rule:
    """Restrict columns to accepted values. By default a row fails only if all are invalid."""
    operator = {"all": " AND ", "any": " OR "}[violated_by]
    predicates = [
        f"NOT ({is_in(column, values)})" for column, values in values_by_column.items()
    ]
    return Rule(
        f"({operator.join(predicates)})",
        f"concat_ws('|', {', '.join(values_by_column)})",
    )


@dataclass(frozen=True)
class Expectations:
    """Thresholds and accepted values for the star schema's quality rules."""

    year: int = 2018
    first_week: int = 44
    min_duration: int = 1
    max_duration: int = 3000
    levels: tuple[str, ...] = ("free", "paid")
    genders: tuple[str, ...] = ("F", "M")

    def profile_rule(self) -> Rule:
        """Return a rule that fails a user only if both ``level`` and ``gender`` are invalid."""
        return accepted_values({"level": self.levels, "gender": self.genders})

    def star_rules(self) -> RulesByTable:
        """Return one rule for each table in the star schema."""
        rules = {
            SONGPLAYS.name: in_year("start_time", self.year),
            USERS.name: self.profile_rule(),
            SONGS.name: in_range("duration", self.min_duration, self.max_duration),
            ARTISTS.name: not_null("name"),
            TIME.name: not_before_week("week", "year", self.first_week, self.year),
        }
        return {table: {"rule": rule} for table, rule in rules.items()}
