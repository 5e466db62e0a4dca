"""Streaming job for incoming export records."""

from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.fernet import FernetKey
from tallymill.operators.exports import CELL_COLUMNS, filter_plaintext_records
from tallymill.operators.protection import encrypt_columns
from tallymill.runtime import filesystem
from tallymill.schemas import EXPORT_RECORDS
from tallymill.streaming.arrivals import LandingZone


def follow_plain_exports(
    landing: LandingZone, output: str, key: FernetKey
) -> StreamingQuery:
    """Encrypt incoming plaintext records and append them to the Parquet folder ``protected``.

    The job is stateless, and Spark's file sink commits each batch exactly once.
    """
    plaintext_df = filter_plaintext_records(landing.read(EXPORT_RECORDS))
    encrypted_df = encrypt_columns(plaintext_df, CELL_COLUMNS, key, null_as="")
    writer = encrypted_df.writeStream.format("parquet").option(
        "path", filesystem.join(output, "protected")
    )
    return landing.start(writer, output)
