"""Table specifications, type casting and constraint validation.

Parquet tables do not enforce key, NOT NULL or length constraints, so Spark jobs check them before
writing. Invalid values are reported as violations and never fail a job.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    rtrim,
    when,
)

from starmart.functions.columns import any_of
from starmart.functions.numbers import to_decimal, total
from starmart.functions.text import parse_time, parse_as
from starmart.operators.joins import flag_matched
from starmart.operators.reshape import (
    aggregate_rows,
    unpivot_columns,
    nan_to_null,
    rename_columns,
    select_columns,
    union_all,
)

VALUE_RULES = ("not_null", "length", "type_domain")


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    `sql_type` is SMALLINT, INT, BIGINT, NUMERIC(p,s), CHAR(n), VARCHAR(n), DATE, TIME or BOOLEAN.
    `references` names a foreign key's parent table, whose primary key has the same column name.
    `exported_as` is the column's name in a star schema export, if different.
    """

    name: str
    sql_type: str
    primary_key: bool = False
    not_null: bool = False
    default: str | None = None
    references: str | None = None
    exported_as: str | None = None

    @property
    def kind(self) -> str:
        """The base SQL type, without length, precision or scale."""
        return self.sql_type.partition("(")[0]

    @property
    def sizes(self) -> list[int]:
        """The type's length, or its precision and scale."""
        return [int(size) for size in re.findall("[0-9]+", self.sql_type)]

    @property
    def rules(self) -> list[str]:
        """The validation rules that apply to individual values in this column."""
        type_rule = "length" if self.kind in ("CHAR", "VARCHAR") else "type_domain"
        return ["not_null", type_rule] if self.not_null else [type_rule]

    @property
    def spark_ddl(self) -> str:
        """The column's Spark SQL definition: no key constraints, and TIME and CHAR as VARCHAR."""
        storage_type = {"TIME": "VARCHAR(8)", "CHAR": f"VAR{self.sql_type}"}.get(
            self.kind, self.sql_type
        )
        required = self.not_null or self.primary_key
        return Field(
            self.name, storage_type, not_null=required, default=self.default
        ).standard_ddl

    @property
    def standard_ddl(self) -> str:
        """The column's definition in standard SQL."""
        clauses = {
            "PRIMARY KEY": self.primary_key,
            "NOT NULL": self.not_null,
            f"DEFAULT {self.default}": self.default,
            f"REFERENCES {self.references} ({self.name})": self.references,
        }
        return " ".join([self.name, self.sql_type, *filter(clauses.get, clauses)])

    def converted(self, source_type: str) -> Column:
        """Cast to the declared type, returning null on failure. Strings are never truncated."""
        if self.kind in ("CHAR", "VARCHAR"):
            return col(self.name).cast("string")
        if self.kind == "TIME":
            return parse_time(self.name)
        if self.kind == "DATE" and source_type == "string":
            return parse_as(self.name, "date")
        if self.kind == "NUMERIC" and source_type == "double":
            return to_decimal(self.name, *self.sizes)
        if self.kind == "BOOLEAN" and source_type != "boolean":
            number = col(self.name).try_cast("double")
            return when(number.isin(0, 1), number == 1)
        return col(self.name).try_cast(self.sql_type)

    def as_key(self, source_type: str) -> Column:
        """Normalize the value for key comparison, so numeric keys like "1" and "01" are equal."""
        value = col(self.name)
        if source_type != "string" or self.kind in ("CHAR", "VARCHAR"):
            return value
        return coalesce(value.try_cast("bigint").cast("string"), value)

    def breaks(self, rule: str, source_type: str) -> Column:
        """Return true where the value violates `rule`, one of the field's `rules`."""
        if rule == "not_null":
            return isnull(self.name)
        if rule == "length":
            return length(rtrim(self.name)) > self.sizes[0]
        return isnotnull(self.name) & isnull(self.converted(source_type))


@dataclass(frozen=True)
class TableSpec:
    """A table definition, including its `partition` expression and clustering columns."""

    name: str
    fields: Sequence[Field]
    partition: str | None = None
    cluster_by: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The column names, in schema order."""
        return [field.name for field in self.fields]

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return next(field.name for field in self.fields if field.primary_key)

    @property
    def foreign_keys(self) -> dict[str, str]:
        """A mapping from each foreign key column to its parent table."""
        return {
            field.name: field.references for field in self.fields if field.references
        }

    @property
    def standard_ddl(self) -> str:
        """The standard SQL CREATE TABLE statement, including all constraints."""
        columns = ",\n".join(f"    {field.standard_ddl}" for field in self.fields)
        return f"CREATE TABLE {self.name} (\n{columns}\n);"

    def field(self, name: str) -> Field:
        """Return the definition of the named column."""
        return self.fields[self.columns.index(name)]

    def without(self, *names: str) -> "TableSpec":
        """Return a spec without the named columns, for rows that have no surrogate keys yet."""
        return TableSpec(
            self.name, [field for field in self.fields if field.name not in names]
        )


def align_columns(
    df: DataFrame, spec: TableSpec, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Rename and reorder columns to match the spec by name, and replace NaN with null.

    Defaults fill missing columns only. They never replace nulls in the input.
    """
    renames = {
        f.exported_as: f.name for f in spec.fields if f.exported_as in df.columns
    }
    df = rename_columns(df, renames)
    missing = [
        field for field in spec.fields if field.default and field.name not in df.columns
    ]
    df = df.withColumns({field.name: expr(field.default) for field in missing})
    return nan_to_null(select_columns(df, [*spec.columns, *extra_columns]))


def cast_columns(aligned_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Cast aligned columns to their declared types. Values that cannot be cast become null."""
    dtypes = dict(aligned_df.dtypes)
    return aligned_df.withColumns(
        {f.name: f.converted(dtypes[f.name]) for f in spec.fields}
    )


def conform_to_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Rename, reorder and cast columns to match the spec."""
    return cast_columns(align_columns(df, spec), spec)


def flag_invalid_values(aligned_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add a `fault` column with the first row-level constraint violated, or null."""
    dtypes = dict(aligned_df.dtypes)
    violation = when(
        any_of(isnull(f.name) for f in spec.fields if f.primary_key), "primary_key"
    )
    for rule in VALUE_RULES:
        conditions = [
            f.breaks(rule, dtypes[f.name]) for f in spec.fields if rule in f.rules
        ]
        violation = violation.when(any_of(conditions), rule)
    return aligned_df.withColumn("fault", violation)


def flag_duplicate_keys(flagged_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Flag all rows that share a primary key, overriding any existing `fault`."""
    keyed_df = flagged_df.withColumn("_id", _as_key(flagged_df, spec, spec.key))
    counts_df = keyed_df.groupBy("_id").agg(count("*").alias("_rows"))
    joined_df = flag_matched(
        keyed_df, counts_df.where("_rows > 1"), ["_id"], "_shared"
    ).drop("_id")
    return joined_df.withColumn(
        "fault", expr("IF(_shared, 'primary_key', fault)")
    ).drop("_shared")


def flag_orphans(
    flagged_df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag otherwise valid rows with a non-null foreign key missing from the loaded `parents`."""
    dtypes = dict(flagged_df.dtypes)
    for column, parent in spec.foreign_keys.items():
        violation = when(isnotnull(column) & ~col("_found"), "foreign_key")
        keyed_df = flagged_df.withColumn(
            "_id", spec.field(column).converted(dtypes[column])
        )
        flagged_df = flag_matched(keyed_df, parents[parent], {"_id": column}, "_found")
        flagged_df = flagged_df.withColumn("fault", coalesce("fault", violation)).drop(
            "_id", "_found"
        )
    return flagged_df


def count_value_violations(
    aligned_df: DataFrame, spec: TableSpec, rules: Sequence[str] = VALUE_RULES
) -> DataFrame:
    """Count violations of the applicable `rules` per column and rule, in a single scan."""
    dtypes = dict(aligned_df.dtypes)
    violations = [
        _violation_record(
            spec, field.name, rule, count_if(field.breaks(rule, dtypes[field.name]))
        )
        for field in spec.fields
        for rule in field.rules
        if rule in rules
    ]
    return aggregate_rows(aligned_df, violations)


def count_key_violations(aligned_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count rows with a null primary key, plus duplicates beyond the first row per key."""
    violation_count = count("*") - count_distinct(_as_key(aligned_df, spec, spec.key))
    return aggregate_rows(
        aligned_df, [_violation_record(spec, spec.key, "primary_key", violation_count)]
    )


def count_orphans(
    aligned_df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count the rows with no matching parent row, per foreign key."""
    orphans_df = count_key_usage(aligned_df, spec, parents).where("parent_rows = 0")
    counts = {
        column: total(when(col("column_name") == column, col("child_rows")))
        for column in spec.foreign_keys
    }
    return aggregate_rows(
        orphans_df,
        [_violation_record(spec, c, "foreign_key", n) for c, n in counts.items()],
    )


def count_key_usage(
    aligned_df: DataFrame, spec: TableSpec, parents: Mapping[str, DataFrame]
) -> DataFrame:
    """Count `child_rows` and `parent_rows` per foreign key (`column_name`) and id (`value`).

    Both sides are unioned and aggregated instead of joined, so hot keys are partially aggregated
    before the shuffle and the child table is scanned once for all its foreign keys. String ids
    remain strings, so non-numeric ids are reported too.
    """
    tables = [(aligned_df, list(spec.foreign_keys))]
    tables += [
        (parents[parent], [column]) for column, parent in spec.foreign_keys.items()
    ]
    key_dfs = [
        df.select([_as_key(df, spec, name) for name in names]) for df, names in tables
    ]
    common_type = (
        "string"
        if any(dtype == "string" for df in key_dfs for _, dtype in df.dtypes)
        else "bigint"
    )
    child_df, *parent_dfs = (
        unpivot_columns(df, df.columns, common_type) for df in key_dfs
    )
    combined_df = union_all([child_df.withColumn("child", lit(True)), *parent_dfs])
    return combined_df.groupBy("column_name", "value").agg(
        count("child").alias("child_rows"),
        count_if(isnull("child")).alias("parent_rows"),
    )


def _as_key(df: DataFrame, spec: TableSpec, name: str) -> Column:
    return spec.field(name).as_key(dict(df.dtypes)[name]).alias(name)


def _violation_record(
    spec: TableSpec, column: str, rule: str, violations: Column
) -> dict:
    return {
        "table_name": spec.name,
        "column_name": column,
        "rule": rule,
        "violations": violations,
    }
