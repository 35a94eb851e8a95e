"""Clean raw observations into typed, validated readings."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, nanvl
from pyspark.sql.types import NumericType, StructField

from skyproof.columns import (
    LABEL,
    LABEL_NAMES,
    MEASUREMENTS,
    RAW_NAMES,
    quote_identifier,
)
from skyproof.functions.parsing import are_numbers, is_missing, to_double, to_label

_CANONICAL_NAMES = {
    "time": "time_step",
    "prn": "prn",
    **{name: name for name in MEASUREMENTS},
    **{raw: name for name, raw in RAW_NAMES.items()},
}


def canonical_name(name: str) -> str:
    """Return the long, lowercase name of a measurement, satellite or time step column.

    Other names are returned unchanged.
    """
    return _CANONICAL_NAMES.get(name.lower(), name)


def normalize_columns(observations: DataFrame) -> DataFrame:
    """Rename every column to its ``canonical_name``."""
    renames = {name: canonical_name(name) for name in observations.columns}
    return observations.withColumnsRenamed(
        {old: new for old, new in renames.items() if old != new}
    )


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing any of ``names`` that are missing from the DataFrame."""
    present = set(df.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise ValueError(f"Missing {description}: {', '.join(missing)}")


def coerce_numeric(
    observations: DataFrame, names: Sequence[str] = MEASUREMENTS
) -> DataFrame:
    """Cast the named columns, if present, to double. NaN and non-numeric values become null."""

    def coerce(name: str, data_type: str) -> Column:
        if data_type == "string":
            return to_double(col(name))
        return nanvl(col(name).cast("double"), lit(None))

    return observations.withColumns(
        {
            name: coerce(name, data_type)
            for name, data_type in observations.dtypes
            if name in names
        }
    )


def is_usable(observations: DataFrame) -> Column:
    """Return a predicate that checks all twelve measurements are numbers or numeric strings."""
    require_columns(observations, MEASUREMENTS, "measurements")
    dtypes = dict(observations.dtypes)
    string_cols = [name for name in MEASUREMENTS if dtypes[name] == "string"]
    typed_cols = (name for name in MEASUREMENTS if name not in string_cols)
    conditions = [f"{name} IS NOT NULL AND NOT isnan({name})" for name in typed_cols]
    predicate = expr(" AND ".join(conditions) or "true")
    return predicate & are_numbers(string_cols) if string_cols else predicate


def clean(observations: DataFrame) -> DataFrame:
    """Normalize column names, drop unusable rows and cast measurements to double.

    Infinite measurements, duplicate readings and nulls in other columns are preserved. Cleaning
    is idempotent.
    """
    normalized = normalize_columns(observations)
    usable = normalized.filter(is_usable(normalized))
    dtypes = dict(normalized.dtypes)
    cast_cols = [name for name in MEASUREMENTS if dtypes[name] != "double"]
    return usable.withColumns(
        {name: expr(f"try_cast({name} AS DOUBLE)") for name in cast_cols}
    )


def zero_fill_exprs(df: DataFrame, keep: Sequence[str] = ()) -> list[Column]:
    """Return select expressions that replace null, NaN and infinity with 0.

    Non-numeric columns and columns in ``keep`` pass through unchanged.
    """

    def build_fill_sql(field: StructField) -> str:
        name = quote_identifier(field.name)
        if field.name in keep or not isinstance(field.dataType, NumericType):
            return name
        return f"if(abs(double({name})) < double('inf'), {name}, 0) AS {name}"

    return [expr(build_fill_sql(field)) for field in df.schema]


def fill_non_finite(df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Replace null, NaN and infinity with 0 in numeric columns not listed in ``keep``."""
    return df.select(*zero_fill_exprs(df, keep))


def find_label(columns: Sequence[str]) -> str | None:
    """Return the first of ``LABEL_NAMES`` present, falling back to a case-insensitive match."""
    known_names = {name.lower() for name in LABEL_NAMES}
    case_variants = [name for name in columns if name.lower() in known_names]
    return next(
        (name for name in (*LABEL_NAMES, *case_variants) if name in columns), None
    )


def parse_label_column(df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Parse the label column into ``spoofed`` and drop other candidate label columns.

    Missing labels default to 0. Labels other than 0 or 1 also become 0, but set ``bad_label``.
    """
    label_col = label_col or find_label(df.columns)
    if label_col not in df.columns:
        raise ValueError(
            f"No label column; looked for {label_col or ', '.join(LABEL_NAMES)}"
        )
    # Rename by position, because Spark resolves names case-insensitively ('label' vs. 'Label').
    renamed = df.toDF(*("_label" if name == label_col else name for name in df.columns))
    raw_label = col("_label").cast("string")
    parsed = drop_labels(renamed).withColumn(LABEL, to_label(raw_label))
    flagged = parsed.withColumn("bad_label", isnull(LABEL) & ~is_missing(raw_label))
    return flagged.fillna({LABEL: 0}).drop("_label")


def parse_label_strict(df: DataFrame, label_col: str | None = None) -> DataFrame:
    """Apply ``parse_label_column``, raising on invalid labels so they cannot corrupt training."""
    parsed = parse_label_column(df, label_col)
    invalid_rows = normalize_columns(parsed.filter("bad_label"))
    n_invalid = invalid_rows.count()
    if n_invalid and set(MEASUREMENTS) <= set(invalid_rows.columns):
        # Ignore invalid labels on rows that cleaning drops anyway, such as repeated header lines.
        n_invalid = invalid_rows.filter(is_usable(invalid_rows)).count()
    if n_invalid:
        raise ValueError(
            f"{n_invalid} rows have a label that is neither empty, 0 nor 1"
        )
    return parsed.drop("bad_label")


def drop_labels(df: DataFrame) -> DataFrame:
    """Drop all candidate label columns to prevent label leakage into model features."""
    return df.drop(*LABEL_NAMES)
