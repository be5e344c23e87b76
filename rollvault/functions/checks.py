"""Column helpers that map named conditions to validation outcomes and audit findings."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ACCEPTED = "accepted"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical AND."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with logical OR."""
    return reduce(or_, conditions, F.lit(False))


def first_match(
    cases: Mapping[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the name of the first true condition."""
    (name, condition), *rest = cases.items()
    label = F.when(condition, name)
    for name, condition in rest:
        label = label.when(condition, name)
    return label.otherwise(otherwise)


def first_failure(
    checks: Mapping[str, Column], otherwise: Column | str | None = ACCEPTED
) -> Column:
    """Return the name of the first failed check. A null result counts as a failure (fail closed)."""
    return first_match(
        {name: ~condition.eqNullSafe(True) for name, condition in checks.items()},
        otherwise,
    )


def explode_matches(cases: Mapping[str, Column]) -> Column:
    """Explode the names of all true conditions into one row each."""
    return F.explode(
        F.array_compact(
            F.array(*[F.when(condition, name) for name, condition in cases.items()])
        )
    )


def translate(value: Column | str, mapping: Mapping[str, object]) -> Column:
    """Look up ``value`` in a small literal map, returning null if the key is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.try_element_at(F.create_map(*entries), value)
