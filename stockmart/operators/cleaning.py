"""A declarative cleaning engine.

A table's cleaning is data: an ordered list of ``Rule`` objects, each naming a
column, the expression that cleans it and, optionally, the condition a row must
meet to be kept. ``apply_rules`` turns the list into a handful of projections
and one filter, so a whole table is cleaned in a single narrow stage with no
shuffle and no Python evaluation. Rows that fail a condition are not lost: they
come back separately with the first failing column and its reason.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

Columns = Mapping[str, Column]


@dataclass(frozen=True)
class Rule:
    """Clean one column.

    ``value`` receives the current columns (raw ones, or values cleaned by
    earlier passes) and their source types, and returns the cleaned value.
    ``keep`` receives the cleaned value and the columns the rule read, and
    returns the condition a row must satisfy; a NULL condition rejects the row. ``stage`` orders rules that read
    other cleaned columns: a rule sees the results of all lower stages.
    """

    column: str
    value: Callable[[Columns, Mapping[str, DataType]], Column]
    keep: Callable[[Column, Columns], Column] | None = None
    reason: str = ""
    stage: int = 0


@dataclass(frozen=True)
class TableRules:
    """The cleaning of one table: its rules and the output columns, in order."""

    table: str
    rules: Sequence[Rule]
    output: Sequence[str]
    types: Mapping[str, str] = field(default_factory=dict)


REJECT_COLUMN = "reject_column"
REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class CompiledRules:
    """A table's rules turned into Column expressions for a given input schema.

    Building the expressions costs many calls into the JVM (a number-word
    parser alone is a few hundred nodes), so compiled rules can be kept and
    applied to any DataFrame with the same schema."""

    table: str
    raw_names: tuple[str, ...]
    stages: tuple[tuple[dict, dict], ...]  # per stage: (values, flags)
    reject: dict
    output: tuple


@dataclass(frozen=True)
class CleanResult:
    """Kept rows (the cleaned table) and rejected rows (raw values plus reason)."""

    kept: DataFrame
    rejected: DataFrame
    staged: DataFrame
    compiled: CompiledRules

    def persisted(self) -> CleanResult:
        """The same rows, for readers of both kinds: each row is cleaned once.

        ``staged`` is persisted until the caller ends that. It holds the cleaned
        values, and the raw ones of rejected rows only.
        """
        rejected = F.col(REJECT_COLUMN).isNotNull()
        raw = {c: f"__raw_{c}" for c in self.compiled.raw_names}
        values = [F.when(rejected, F.col(c)).alias(name) for c, name in raw.items()]
        staged = self.staged.select(*self.compiled.output, *values, *self.compiled.reject)
        staged.persist(StorageLevel.MEMORY_AND_DISK)
        return CleanResult(
            kept=staged.where(~rejected).select(*self.kept.columns),
            rejected=staged.where(rejected).select(
                F.lit(self.compiled.table).alias("table_name"),
                *[F.col(name).alias(c) for c, name in raw.items()],
                *self.compiled.reject,
            ),
            staged=staged,
            compiled=self.compiled,
        )


def compile_rules(spec: TableRules, source_types: Mapping[str, DataType]) -> CompiledRules:
    raw_names = list(source_types)
    current: dict[str, str] = {c: c for c in raw_names}
    checks: list[tuple[str, str, str]] = []  # (flag column, column, reason)
    stages = []
    for stage in sorted({r.stage for r in spec.rules}):
        rules = [r for r in spec.rules if r.stage == stage]
        view = {name: F.col(col) for name, col in current.items()}
        values = {f"__{r.column}_s{stage}": r.value(view, source_types) for r in rules}
        flags = {}
        for i, r in enumerate(rules):
            current[r.column] = f"__{r.column}_s{stage}"
            if r.keep is not None:
                flag = f"__ok_{r.column}_s{stage}_{i}"
                flags[flag] = F.coalesce(r.keep(F.col(current[r.column]), view), F.lit(False))
                checks.append((flag, r.column, r.reason or "rejected"))
        stages.append((values, flags))
    checks.sort(key=lambda check: raw_names.index(check[1]))
    failing_column = F.coalesce(*[F.when(~F.col(f), F.lit(c)) for f, c, _ in checks]) if checks else F.lit(None)
    failing_reason = F.coalesce(*[F.when(~F.col(f), F.lit(r)) for f, _, r in checks]) if checks else F.lit(None)
    reject = {REJECT_COLUMN: failing_column.cast("string"), REJECT_REASON: failing_reason.cast("string")}
    output = []
    for name in spec.output:
        expr = F.col(current[name])
        if name in spec.types:
            expr = expr.cast(spec.types[name])
        output.append(expr.alias(name))
    return CompiledRules(spec.table, tuple(raw_names), tuple(stages), reject, tuple(output))


def apply_compiled(df: DataFrame, compiled: CompiledRules) -> CleanResult:
    staged = df
    for values, flags in compiled.stages:
        staged = staged.withColumns(values)
        if flags:
            staged = staged.withColumns(flags)
    staged = staged.withColumns(compiled.reject)
    kept = staged.where(F.col(REJECT_COLUMN).isNull()).select(*compiled.output)
    rejected = staged.where(F.col(REJECT_COLUMN).isNotNull()).select(
        F.lit(compiled.table).alias("table_name"),
        *[F.col(c) for c in compiled.raw_names],
        F.col(REJECT_COLUMN),
        F.col(REJECT_REASON),
    )
    return CleanResult(kept=kept, rejected=rejected, staged=staged, compiled=compiled)


def apply_rules(df: DataFrame, spec: TableRules) -> CleanResult:
    """Apply a table's rules; see the module docstring."""
    return apply_compiled(df, compile_rules(spec, {f.name: f.dataType for f in df.schema.fields}))
