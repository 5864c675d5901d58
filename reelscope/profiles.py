"""Cleaning profiles: the choices that distinguish the two ways of reducing
the catalog to a report.

``TYPED`` (the default) reads named columns as they are: NULL and '' are
missing, every other value is a key exactly as written, types are limited to
an allow-list, and means are taken over the rows that carry each unit.

``LENIENT`` strips whitespace, replaces blank values with 'Unknown' and then
drops 'unknown' in any case (release years drop only the exact 'Unknown'),
keeps the two largest type groups without an allow-list, parses durations
ignoring case and padding, and divides summed durations by the number of all
rows.
"""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

# The report dimensions, by input column name.
DIMENSIONS = ("country", "director", "release_year", "date_added", "type")


@dataclass(frozen=True)
class Profile:
    name: str
    lenient_keys: bool
    duration_rule: str
    means_over_all_rows: bool
    type_allow: tuple[str, ...] | None
    limits: tuple[tuple[str, int], ...]

    def limit(self, dimension: str) -> int:
        return dict(self.limits)[dimension]

    @property
    def max_limit(self) -> int:
        return max(k for _, k in self.limits)

    def replace(self, **changes) -> "Profile":
        return dataclasses.replace(self, **changes)


TYPED = Profile(
    name="typed",
    lenient_keys=False,
    duration_rule="typed",
    means_over_all_rows=False,
    type_allow=("Movie", "TV Show"),
    limits=(("country", 5), ("director", 5), ("release_year", 50), ("date_added", 1), ("type", 2)),
)

LENIENT = Profile(
    name="lenient",
    lenient_keys=True,
    duration_rule="lenient",
    means_over_all_rows=True,
    type_allow=None,
    limits=(("country", 5), ("director", 5), ("release_year", 40), ("date_added", 1), ("type", 2)),
)

PROFILES = {p.name: p for p in (TYPED, LENIENT)}


def profile_named(name: str) -> Profile:
    try:
        return PROFILES[name]
    except KeyError:
        raise ValueError(f"unknown profile {name!r}; expected one of {sorted(PROFILES)}") from None
