"""Column expressions that implement the policy for resolving conflicting reports."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from itertools import product
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from consensa.codes import NOT_KNOWN_CODE, OTHER_CODE, USABLE_CODES
from consensa.functions.lists import literal_array, position_in

# Sentinel candidate indexes for ineligible rows. Both rank below every eligible candidate, with the catch-all higher.
OTHER, SILENT = -1, -2
# Upper bound on the number of days between any two SQL dates.
CALENDAR_DAYS = date.max.toordinal()


@dataclass(frozen=True)
class ResolutionPolicy:
    """Eligibility and tie-breaking rules for resolving an attribute.

    A candidate is a (value, source) pair, and the one with the most reports wins. Ties are broken by latest report
    date, then by order in ``sources``, then by order in ``values``. Unlisted sources and values are ineligible. If
    ``values`` is not set, any non-null value is eligible and ties are broken by code point order. A participant with no
    eligible candidate falls back to ``other`` if they ever reported it, and to ``unknown`` otherwise.

    The ordering has two representations. ``standing`` is a struct sort key with readable fields, for jobs that explain
    or vary the policy. ``strength`` packs the same fields into one numeric score, which Spark can aggregate without
    sorting; it requires ``values`` to be set.
    """

    attribute: str
    sources: Sequence[str]
    values: Sequence[str] | None = None
    other: str | None = None
    unknown: str | None = None

    def __post_init__(self):
        for priorities in (
            (self.sources,) if self.values is None else (self.sources, self.values)
        ):
            if not priorities or len(set(priorities)) != len(priorities):
                raise ValueError(
                    f"a priority list must not be empty or repeat an entry: {list(priorities)}"
                )

    @property
    def result(self) -> str:
        """The name of the column that holds the resolved value."""
        return f"best_{self.attribute}"

    @property
    def n_candidates(self) -> int:
        """The number of eligible (value, source) pairs."""
        if self.values is None:
            raise ValueError(
                f"this job needs a policy that lists the values of {self.attribute}"
            )
        return len(self.sources) * len(self.values)

    def with_sources(self, sources: Sequence[str]) -> Self:
        """Return a copy of this policy with the given eligible sources, highest priority first."""
        return replace(self, sources=tuple(sources))

    def source_rank(self) -> Column:
        """Return the row's 1-based source priority, or null if the source is ineligible."""
        return position_in(F.col("source"), self.sources)

    def value_rank(self) -> Column:
        """Return the row's 1-based value priority, or null if the value is ineligible."""
        value = F.col(self.attribute)
        return (
            F.when(value.isNotNull(), 1)
            if self.values is None
            else position_in(value, self.values)
        )

    def can_vote(self) -> Column:
        """Return whether the row's source and value are both eligible."""
        return self.source_rank().isNotNull() & self.value_rank().isNotNull()

    def is_other(self) -> Column:
        """Return whether the row holds the catch-all value."""
        return F.col(self.attribute) == F.lit(self.other)

    def standing(self) -> Column:
        """Return a struct sort key that orders evidence rows best first, or null for ineligible rows."""
        return F.when(
            self.can_vote(),
            F.struct(
                (-F.col("n_reports")).alias("by_count"),
                (-F.unix_date("last_date")).alias("by_recency"),
                self.source_rank().alias("by_source"),
                self.value_rank().alias("by_prevalence"),
                F.col(self.attribute).alias("value"),
            ),
        )

    def outcome(self, winner: Column, has_other: Column) -> Column:
        """Return the value from the winning sort key, or the fallback if there is no winner."""
        return F.coalesce(
            winner["value"], F.when(has_other, F.lit(self.other)), F.lit(self.unknown)
        )

    def elect(self, sort_key: Column | None = None) -> Column:
        """Aggregate a participant's evidence into the resolved value, optionally ranking by a custom ``sort_key``."""
        if sort_key is None and self.values is not None:
            return self.value_of(
                F.max(
                    self.strength(
                        self.candidate(), F.col("n_reports"), F.col("last_date")
                    )
                )
            )
        return self.outcome(
            F.min(self.standing() if sort_key is None else sort_key),
            F.bool_or(self.is_other()),
        )

    def candidate(self) -> Column:
        """Return the row's 0-based candidate index, or a negative sentinel if ineligible. Higher indexes win ties."""
        index = (
            self.n_candidates
            - (self.source_rank() - 1) * len(self.values)
            - self.value_rank()
        )
        return F.coalesce(index, F.when(self.is_other(), OTHER).otherwise(SILENT))

    def strength(
        self, candidate: Column, n_reports: Column, last_date: Column
    ) -> Column:
        """Pack count, date and candidate index into one mixed-radix score. A participant's highest score wins."""
        base_score = n_reports.cast("long") * CALENDAR_DAYS + F.unix_date(last_date)
        return F.when(
            candidate >= 0, base_score * self.n_candidates + candidate
        ).otherwise(candidate)

    def value_of(self, score: Column) -> Column:
        """Decode a participant's highest ``strength`` score into the resolved value, applying fallbacks."""
        candidate_values = literal_array(
            [value for _, value in product(self.sources, self.values)][::-1]
        )
        winner = F.when(
            score >= 0, candidate_values[(score % self.n_candidates).cast("int")]
        )
        return F.coalesce(
            winner, F.when(score == OTHER, F.lit(self.other)), F.lit(self.unknown)
        )


# The store's default policy: admissions take priority over enrolment forms, and no other source is eligible.
STANDARD_POLICY = ResolutionPolicy(
    "ethnicity_code", ("hes_apc", "dams"), USABLE_CODES, OTHER_CODE, NOT_KNOWN_CODE
)
# All feeds are eligible, in descending order of data quality.
ALL_SOURCES_POLICY = STANDARD_POLICY.with_sources(
    ("hes_apc", "hes_ae", "hes_op", "dams")
)
