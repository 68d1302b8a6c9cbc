"""Training-program slices: which vacancies a program selects, and through which tracks.

A program name is read as a regular expression over the catalog's program
names, which gives its program codes and tracks. The catalog is a small,
validated lookup; its resolution is collected once to build literal match
expressions, so the per-row work is native string and regex functions with
patterns compiled once per task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plazas.operators.slices import by_country


def resolve_program(catalog: DataFrame) -> DataFrame:
    """(program name, selected catalog row) pairs.

    Each distinct name is matched, as a case-sensitive unanchored regular
    expression, against every catalog program name, so a name can select longer
    names or nothing at all.
    """
    names = catalog.select(F.col("program").alias("name")).distinct()
    rows = catalog.select(
        F.col("program").alias("selected"), "program_code", "track_code", "track"
    )
    return names.join(rows, F.regexp(F.col("selected"), F.col("name"))).select(
        F.col("name").alias("program"), "program_code", "track_code", "track"
    )


@dataclass(frozen=True)
class ProgramSelection:
    """Codes and tracks a program name selects in the catalog."""

    program: str
    codes: tuple[str, ...]
    tracks: tuple[tuple[str, str], ...]  # (track_code, track name)

    def member(self, program_codes: Column) -> Column:
        """True when the codes field contains any selected code as a literal substring."""
        cond = F.lit(False)
        for code in self.codes:
            cond = cond | program_codes.contains(code)
        return cond

    def track_pattern(self) -> str:
        """Alternation of the track codes, longest first, so 'ADM' wins over 'AD'."""
        codes = sorted({c for c, _ in self.tracks}, key=lambda c: (-len(c), c))
        return "|".join(r"\Q" + c + r"\E" for c in codes)

    def track_occurrences(self, track_codes: Column) -> Column:
        """Non-overlapping left-to-right occurrences of the program's track codes."""
        return F.regexp_extract_all(track_codes, F.lit(self.track_pattern()), 0)


def program_selections(catalog: DataFrame) -> list[ProgramSelection]:
    """Resolve every catalog program name; names selecting nothing are left out."""
    rows = resolve_program(catalog).collect()
    by_name: dict[str, tuple[set, set]] = {}
    for r in rows:
        codes, tracks = by_name.setdefault(r.program, (set(), set()))
        codes.add(r.program_code)
        tracks.add((r.track_code, r.track))
    return [
        ProgramSelection(name, tuple(sorted(codes)), tuple(sorted(tracks)))
        for name, (codes, tracks) in sorted(by_name.items())
    ]


def _track_names(selections: Sequence[ProgramSelection]) -> Column:
    pairs = sorted({t for s in selections for t in s.tracks})
    if not pairs:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*[F.lit(x) for pair in pairs for x in pair])


def program_members(df: DataFrame, selections: Sequence[ProgramSelection]) -> DataFrame:
    """One row per (vacancy row, program it mentions), whatever its tracks.

    Adds ``program``. Track codes are not read.
    """
    names = [F.when(s.member(F.col("program_codes")), F.lit(s.program)) for s in selections]
    programs = F.array_compact(F.array(*names)).cast("array<string>")
    return df.select("*", F.explode(programs).alias("program"))


def program_memberships(df: DataFrame, selections: Sequence[ProgramSelection]) -> DataFrame:
    """One row per (vacancy row, program it mentions), with the program's track occurrences.

    Adds ``program`` and ``track_occurrences`` (array of track codes, possibly
    empty). Rows mentioning no program are dropped.
    """
    entries = [
        F.when(
            s.member(F.col("program_codes")),
            F.struct(
                F.lit(s.program).alias("program"),
                F.coalesce(
                    s.track_occurrences(F.col("track_codes")), F.array().cast("array<string>")
                ).alias("track_occurrences"),
            ),
        )
        for s in selections
    ]
    if not entries:
        return df.select(
            "*",
            F.lit(None).cast("string").alias("program"),
            F.array().cast("array<string>").alias("track_occurrences"),
        ).filter(F.lit(False))
    return df.select("*", F.explode(F.array_compact(F.array(*entries))).alias("m")).select(
        *df.columns, "m.program", "m.track_occurrences"
    )


def program_tracks(
    df: DataFrame, selections: Sequence[ProgramSelection], country: str | None = "Mexico"
) -> DataFrame:
    """The program slice: one row per (vacancy row, program, track occurrence).

    Only rows of ``country`` are considered (the dashboard slices Mexico).
    Repeated codes give repeated rows; unknown or other programs' codes give none,
    and rows without an occurrence are dropped. All input columns are kept and
    ``program`` and ``track`` are added.
    """
    if country is not None:
        df = by_country(df, country)
    names = _track_names(selections)
    members = program_memberships(df, selections)
    return members.select(
        *df.columns, "program", F.explode("track_occurrences").alias("code")
    ).select(*df.columns, "program", F.element_at(names, F.col("code")).alias("track"))
