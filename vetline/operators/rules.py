"""Rule and suite declarations.

A rule is data: the column it reads, its name, quality dimension, severity on
failure, threshold, and how a row violates it. Suites list a table's rules in the
order their verdicts are emitted. Evaluation lives in :mod:`vetline.operators.checks`.

Kinds of rule:

* ``row``       -- a per-row violation flag; passes when no row violates.
* ``null_rate`` -- counts NULLs; passes when nulls / rows <= threshold. Never gates rows.
* ``unique``    -- counts every row whose non-NULL key occurs more than once.

Validity rules skip NULL values: a NULL only ever fails ``not_nullable``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from vetline.functions import parsing

Predicate = Callable[[Column], Column]

COMPLETENESS = "completeness"
UNIQUENESS = "uniqueness"
VALIDITY = "validity"
CONSISTENCY = "consistency"
TIMELINESS = "timeliness"

# Display order of the quality dimensions.
DIMENSIONS = (COMPLETENESS, UNIQUENESS, VALIDITY, CONSISTENCY, TIMELINESS)


@dataclass(frozen=True)
class Rule:
    column: str
    check_name: str
    dimension: str
    severity: str
    kind: str = "row"
    threshold: float = 0.0
    violation: Predicate | None = None
    gates: bool = True

    def flag(self, c: Column) -> Column:
        """Never-NULL per-row violation flag for ``row`` rules."""
        if self.violation is None:
            raise ValueError(f"rule {self.check_name} on {self.column} has no row flag")
        return F.coalesce(self.violation(c), F.lit(False))


@dataclass(frozen=True)
class Suite:
    """The rules of one table, in verdict order."""

    table: str
    key: str
    rules: tuple[Rule, ...] = field(default_factory=tuple)

    @property
    def columns(self) -> list[str]:
        seen: list[str] = []
        for r in self.rules:
            if r.column not in seen:
                seen.append(r.column)
        return seen

    def with_rules(self, *rules: Rule) -> Suite:
        return replace(self, rules=self.rules + tuple(rules))

    def gating_rules(self) -> list[Rule]:
        return [r for r in self.rules if r.kind == "row" and r.gates]


@dataclass(frozen=True)
class ForeignKey:
    """A checked (never enforced) reference from a child column to a parent key."""

    child: str
    column: str
    parent: str
    parent_column: str


def not_null(column: str) -> Rule:
    return Rule(column, "not_nullable", COMPLETENESS, "high", violation=lambda c: c.isNull())


def unique(column: str) -> Rule:
    return Rule(column, "field_uniqueness", UNIQUENESS, "critical", kind="unique", gates=False)


def null_rate(column: str, threshold: float) -> Rule:
    return Rule(column, "null_rate", COMPLETENESS, "high", kind="null_rate", threshold=threshold, gates=False)


def validity(column: str, name: str, is_valid: Predicate) -> Rule:
    """A validity rule from a predicate that is true for good values; NULL passes."""
    return Rule(
        column,
        name,
        VALIDITY,
        "medium",
        violation=lambda c: c.isNotNull() & ~F.coalesce(is_valid(c), F.lit(False)),
    )


def in_set(column: str, values: Sequence[str], name: str | None = None) -> Rule:
    """Exact, case-sensitive, untrimmed membership in a closed set of strings."""
    vals = list(values)
    return validity(column, name or f"validity_{column}_isin", lambda c: c.isin(vals))


def date_castable(column: str, name: str = "validity_date_castable") -> Rule:
    return validity(column, name, parsing.is_valid_date)


def timestamp_castable(column: str, name: str = "validity_timestamp_castable") -> Rule:
    return validity(column, name, parsing.is_valid_date)


def positive_number(column: str, name: str = "validity_numeric_castable") -> Rule:
    return validity(column, name, parsing.is_positive_number)


def positive_price(column: str, name: str = "validity_price_castable") -> Rule:
    return validity(column, name, parsing.is_positive_price)


def custom(column: str, name: str, predicate: Predicate | str) -> Rule:
    """A user rule: ``predicate`` maps the column to true for good values.

    ``predicate`` may be a ``Column -> Column`` callable or a SQL boolean expression
    over the column name; a boolean ``pandas_udf`` fits the callable slot too.
    """
    if isinstance(predicate, str):
        sql = predicate
        return validity(column, name, lambda c: F.expr(sql))
    return validity(column, name, predicate)
