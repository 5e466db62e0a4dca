"""Input file schemas, declared as mappings from column name to Spark type."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

Schema = Mapping[str, str]

SALES: Schema = {
    "product_name": "string",
    "quantity": "bigint",
    "price": "decimal(18,2)",
    "sale_date": "date",
}
BOOKS: Schema = {
    "book_id": "bigint",
    "title": "string",
    "author_id": "bigint",
    "genre": "string",
    "price": "decimal(18,2)",
    "publish_date": "date",
}
AUTHORS: Schema = {"author_id": "bigint", "name": "string"}
MOVIES: Schema = {
    "movie_id": "bigint",
    "title": "string",
    "genre": "string",
    "release_date": "date",
    "budget": "decimal(18,2)",
}
ACTORS: Schema = {
    "actor_id": "bigint",
    "name": "string",
    "birth_date": "date",
    "country": "string",
}
ROLES: Schema = {"movie_id": "bigint", "actor_id": "bigint"}
WEATHER: Schema = {
    "station_id": "bigint",
    "obs_date": "date",
    "temperature": "double",
    "precipitation": "double",
}
TRAFFIC: Schema = {
    "ip": "string",
    "ts": "timestamp_ntz",
    "method": "string",
    "url": "string",
    "response_code": "int",
    "response_size": "bigint",
}
USERS: Schema = {
    "id": "bigint",
    "name": "string",
    "email": "string",
    "city": "string",
    "age": "int",
    "salary": "int",
    "registration_date": "date",
}
RAW_USERS: Schema = dict.fromkeys(USERS, "string")
EXPORT_RECORDS: Schema = {"record_id": "bigint", "file_name": "string", **RAW_USERS}

# Maps column names to the alternative headers that input files may use.
HEADER_ALIASES = {"sale_date": "date", "obs_date": "date", "ts": "timestamp"}


def with_file_date(schema: Schema) -> Schema:
    """Return the schema with a ``file_date`` column for the delivery date of daily files."""
    return {**schema, "file_date": "date"}


def quoted(name: str) -> str:
    """Quote a column name for Spark's parser, allowing it to contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in schema.items()
    )


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select the schema's columns in order and cast them to their declared types."""
    return df.select(
        *(F.col(quoted(name)).cast(data_type) for name, data_type in schema.items())
    )


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row, single-partition DataFrame for selecting literals."""
    return spark.range(1, numPartitions=1)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a DataFrame from a small list, such as a file listing, without Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return create_single_row_df(spark).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame that the optimiser can recognise as an empty relation."""
    null_exprs = [
        f"CAST(NULL AS {data_type}) AS {quoted(name)}"
        for name, data_type in schema.items()
    ]
    return create_single_row_df(spark).selectExpr(*null_exprs).limit(0)
