"""Splitting delimited lines and typing their fields with built-in expressions.

Each typed-field helper returns ``(value, bad)``: the parsed value (null for a
missing or empty cell) and a flag that is true when the cell holds text that
does not parse.  A non-empty cell whose value comes out null is rejected.
:func:`typed_record` combines a list of field specs into typed columns plus one ``error`` column naming the first field that failed; a line
with an error gets all typed fields null.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch.functions.times import real_date

INT_RE = r"^[+-]?[0-9]+\z"
DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_QUOTED = r'"(?:[^"]++|"")*+"'


def split_plain(line: Column, sep: str = ",") -> Column:
    """Split on every separator; empty fields are kept as ""."""
    return F.split(line, sep, -1)


def split_quoted(line: Column) -> Column:
    """Split a CSV line with double-quote quoting and unquote each field.

    A field wrapped in quotes may hold commas; it loses the quotes, and "" inside
    becomes one quote.  Any other field is kept exactly, quotes within it too.
    """
    # With a comma in front, every field starts with one.
    parts = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(rf",({_QUOTED}(?=,|\z)|[^,]*+)"), F.lit(1))
    return F.transform(parts, lambda f: F.when(
        f.rlike(rf"^{_QUOTED}\z"), F.replace(f.substr(F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))).otherwise(f))


def field(arr: Column, i: int) -> Column:
    """The i-th field (0-based); null when the line has fewer fields."""
    return F.try_element_at(arr, F.lit(i + 1))


def _blank(text: Column) -> Column:
    return text.isNull() | (text == "")


def as_text(text: Column) -> tuple[Column, Column]:
    return text, F.lit(False)


def as_int(text: Column, kind: str = "int") -> tuple[Column, Column]:
    value = F.when(text.rlike(INT_RE), text.try_cast(kind))
    return value, ~_blank(text) & value.isNull()


def as_long(text: Column) -> tuple[Column, Column]:
    return as_int(text, "long")


def as_decimal_number(text: Column, kind: str = "double") -> tuple[Column, Column]:
    value = F.when(text.rlike(DECIMAL_RE), text.try_cast(kind))
    return value, ~_blank(text) & value.isNull()


def as_double(text: Column) -> tuple[Column, Column]:
    return as_decimal_number(text, "double")


def as_float(text: Column) -> tuple[Column, Column]:
    return as_decimal_number(text, "float")


def as_size(g_factor: int = 1024 ** 3) -> Callable[[Column], tuple[Column, Column]]:
    """Integer sizes, or a decimal with suffix ``g`` times ``g_factor``, truncated."""
    def parse(text: Column) -> tuple[Column, Column]:
        plain = F.when(text.rlike(INT_RE), text.try_cast("long"))
        num = F.regexp_extract(text, r"^([0-9]+\.?[0-9]*|\.[0-9]+)g\z", 1)
        scaled = F.when(text.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)g\z"),
                        F.floor(num.try_cast("decimal(30,9)") * F.lit(Decimal(g_factor))).try_cast("long"))
        value = F.coalesce(plain, scaled)
        return value, ~_blank(text) & value.isNull()
    return parse


def as_month_day_year(text: Column) -> tuple[Column, Column]:
    """M/d/yyyy with a four-digit year and a real date."""
    pat = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
    parts = [F.regexp_extract(text, pat, i).try_cast("int") for i in (1, 2, 3)]
    value = F.when(text.rlike(pat), real_date(parts[2], parts[0], parts[1]))
    return value, ~_blank(text) & value.isNull()


def as_iso_date(text: Column) -> tuple[Column, Column]:
    """yyyy-MM-dd of a real date."""
    pat = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"
    parts = [F.regexp_extract(text, pat, i).try_cast("int") for i in (1, 2, 3)]
    value = F.when(text.rlike(pat), real_date(parts[0], parts[1], parts[2]))
    return value, ~_blank(text) & value.isNull()


@dataclass(frozen=True)
class FieldSpec:
    name: str
    parse: Callable[[Column], tuple[Column, Column]]
    required: bool = False


def typed_record(df: DataFrame, arr: Column, specs: list[FieldSpec], max_fields: int | None = None,
                 keep: list[str] | None = None, strict: bool = False) -> DataFrame:
    """``keep`` columns, typed columns for ``specs`` over the split line ``arr``,
    and ``error``.

    A line with more than ``max_fields`` fields, a required field that is
    missing or empty, or a cell that does not parse is rejected, and then all
    its typed fields are null; with ``strict`` the job fails on the first
    rejected line instead.  The work is staged in separate projections so
    that each cell is split and parsed once.
    """
    max_fields = max_fields or len(specs)
    keep = keep if keep is not None else df.columns
    values = [spec.parse(field(F.col("_arr"), i))[0].alias(f"_v{i}") for i, spec in enumerate(specs)]
    error = F.coalesce(F.when(F.size("_arr") > max_fields, F.lit(f"more than {max_fields} fields")),
                       *[F.col(f"_e{i}") for i in range(len(specs))])
    if strict:
        error = F.when(error.isNotNull(), F.raise_error(F.concat(F.lit("rejected line: "), error)))
    return (df.select(*keep, arr.alias("_arr"))
            .select(*keep, "_arr", *values)
            .select(*keep, "_arr", *[f"_v{i}" for i in range(len(specs))], *_flags_over_values(specs))
            .withColumn("error", error)
            .select(*keep, *[F.when(F.col("error").isNull(), F.col(f"_v{i}")).alias(spec.name)
                             for i, spec in enumerate(specs)], "error"))


def _flags_over_values(specs: list[FieldSpec]) -> list[Column]:
    """Per-cell rejection messages, computed from the already parsed values."""
    out = []
    for i, spec in enumerate(specs):
        text = field(F.col("_arr"), i)
        bad = F.lit(False) if spec.parse is as_text else ~_blank(text) & F.col(f"_v{i}").isNull()
        if spec.required:
            bad = bad | _blank(text) | F.col(f"_v{i}").isNull()
        out.append(F.when(bad, F.concat(F.lit(f"bad {spec.name}: "), F.coalesce(text, F.lit("<missing>"))))
                   .alias(f"_e{i}"))
    return out


def rows_where(df: DataFrame, condition: Column) -> DataFrame:
    """The rows of ``df`` where ``condition`` is true.

    Written as an explode of a zero- or one-element array rather than a
    filter: a filter on a parsed column would be pushed below the parsing
    projections with every parse expression inlined, so each line would be
    parsed twice (and before any repartitioning that spreads the work).
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    row_type = df.select(row).schema[0].dataType
    kept = F.when(condition, F.array(row)).otherwise(F.array().cast(T.ArrayType(row_type)))
    return df.select(F.explode(kept).alias("_row")).select("_row.*")
