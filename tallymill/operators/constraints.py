"""Primary key, type, not-null and length constraints for inserts with raw string values."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.numbers import sum_or_zero
from tallymill.functions.parsing import parse_integer

STORED = "stored"


@dataclass(frozen=True)
class IntegerField:
    """A column of type 'int' or 'bigint'."""

    name: str
    data_type: str = "bigint"
    required: bool = True

    def value(self) -> Column:
        """Return the parsed value, or null if the string is not a valid ``data_type``."""
        return parse_integer(F.col(self.name).cast("string"), self.data_type)

    def violations(self) -> dict[str, Column]:
        """Map each rule name to its violation condition."""
        is_missing = F.col(self.name).isNull()
        rules = {f"{self.name}_null": is_missing} if self.required else {}
        return {**rules, f"{self.name}_type": ~is_missing & self.value().isNull()}

    def rejection(self) -> Column:
        """Return the rejection reason for this column, or null if the value is valid."""
        must_parse = F.lit(self.required) | F.col(self.name).isNotNull()
        return F.when(must_parse & self.value().isNull(), f"bad_{self.name}")


@dataclass(frozen=True)
class TextField:
    """A text column. Its length is measured in code points, and '' is not null."""

    name: str
    required: bool = False
    max_length: int | None = None
    data_type = "string"

    def value(self) -> Column:
        """Return the string value unchanged."""
        return F.col(self.name)

    def violations(self) -> dict[str, Column]:
        """Map each rule name to its violation condition."""
        rules = {f"{self.name}_null": self._is_missing()} if self.required else {}
        if self.max_length is not None:
            rules[f"{self.name}_length"] = self._is_too_long()
        return rules

    def rejection(self) -> Column:
        """Return the rejection reason for this column, or null if the value is valid."""
        null_reason = F.when(self._is_missing(), f"null_{self.name}")
        return null_reason.when(self._is_too_long(), f"long_{self.name}")

    def _is_missing(self) -> Column:
        return F.lit(self.required) & self.value().isNull()

    def _is_too_long(self) -> Column:
        return F.length(self.value()) > F.lit(self.max_length)


@dataclass(frozen=True)
class TableRules:
    """A table definition: its name, integer primary key and non-key columns."""

    name: str
    key: IntegerField
    others: tuple[IntegerField | TextField, ...]

    @property
    def fields(self) -> tuple[IntegerField | TextField, ...]:
        """All columns, starting with the primary key."""
        return (self.key, *self.others)

    @property
    def schema(self) -> dict[str, str]:
        """The typed table's schema."""
        return {field.name: field.data_type for field in self.fields}

    @property
    def quarantine_schema(self) -> dict[str, str]:
        """The schema of rejected inserts, which keep their raw string values."""
        return {
            "insert_no": "bigint",
            "outcome": "string",
            **dict.fromkeys(self.schema, "string"),
        }

    def inserts_from(self, inserts: DataFrame) -> DataFrame:
        """Select the inserts whose ``destination`` is this table."""
        return inserts.filter(F.col("destination") == self.name).select(
            "insert_no", *self.schema
        )

    def values(self) -> list[Column]:
        """Return the column expressions that parse an insert into the table's schema."""
        return [field.value().alias(field.name) for field in self.fields]

    def rejection(self) -> Column:
        """Return the first row-level rejection reason in column order, or null if there is none."""
        return F.coalesce(*(field.rejection() for field in self.fields))


SCORES = TableRules(
    "scores",
    IntegerField("id"),
    (TextField("name", required=True, max_length=40), IntegerField("score", "int")),
)
NAME_TABLES = tuple(
    TableRules(part, IntegerField("id"), (TextField("name"),))
    for part in ("last_name", "first_name", "patronymic")
)
TABLES = (*NAME_TABLES, SCORES)


def constraint_check(inserts: DataFrame, tables: Sequence[TableRules]) -> DataFrame:
    """Count the violations of each rule per ``destination`` table in a single scan.

    Rules are evaluated independently, and every rule gets a row even if it has no violations.
    """
    table_filters = {table.name: F.col("destination") == table.name for table in tables}
    violations = {
        (table.name, rule): table_filters[table.name] & condition
        for table in tables
        for field in table.fields
        for rule, condition in field.violations().items()
    }
    key = F.coalesce(
        *(F.when(table_filters[table.name], table.key.value()) for table in tables)
    )
    per_key = (
        inserts.filter(F.col("destination").isin(list(table_filters)))
        .groupBy("destination", key.alias("key"))
        .agg(
            F.count("*").alias("inserts"),
            F.array(*map(F.count_if, violations.values())).alias("hits"),
        )
    )
    counts = {rule: F.col("hits")[index] for index, rule in enumerate(violations)}
    for table in tables:
        has_key = table_filters[table.name] & F.col("key").isNotNull()
        counts[table.name, f"{table.key.name}_unique"] = F.when(
            has_key, F.col("inserts") - 1
        )
    report = [
        F.struct(
            F.lit(destination).alias("destination"),
            F.lit(rule).alias("rule_name"),
            sum_or_zero(counts[destination, rule]).alias("violations"),
        )
        for destination, rule in sorted(counts)
    ]
    return per_key.agg(F.array(*report).alias("rules")).select(F.inline("rules"))


def classify_inserts(
    inserts: DataFrame, table: TableRules, existing: DataFrame
) -> DataFrame:
    """Add each insert's ``outcome``, as if they were applied sequentially in ``insert_no`` order.

    For each key not in ``existing``, the earliest valid insert is marked 'stored'. Accepted
    inserts are found by aggregation and joined back on the unique ``insert_no``, so heavily
    duplicated keys cause no data skew.
    """
    key = table.key.name
    new_keys = _earliest_valid_inserts(inserts, table).join(existing, key, "anti")
    accepted = new_keys.select("insert_no", F.lit(STORED).alias("outcome"))
    outcome = F.coalesce("outcome", table.rejection(), F.lit(f"duplicate_{key}"))
    return inserts.join(accepted, "insert_no", "left").withColumn("outcome", outcome)


def accepted_rows(inserts: DataFrame, table: TableRules) -> DataFrame:
    """Return the typed rows that an empty table would contain after applying its inserts."""
    table_inserts = table.inserts_from(inserts)
    return table_inserts.join(
        _earliest_valid_inserts(table_inserts, table), "insert_no", "semi"
    ).select(*table.values())


def _earliest_valid_inserts(inserts: DataFrame, table: TableRules) -> DataFrame:
    valid = inserts.filter(table.rejection().isNull())
    per_key = valid.groupBy(table.key.value().alias(table.key.name))
    return per_key.agg(F.min("insert_no").alias("insert_no"))
