"""Erase users from plaintext, masked and encrypted exports.

Email addresses are decrypted and unmasked only inside a projection. The join with the erasure
requests uses a digest salted with a per-run secret, so recovered addresses never reach shuffle
files.
"""

import secrets
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.binding import nested_literal
from tallymill.functions.fernet import FernetKey, looks_like_token, unwrap
from tallymill.functions.masking import Codebook
from tallymill.functions.text import lower_case
from tallymill.jobs.recovery import validate_user_layout
from tallymill.jobs.rewrite import (
    RewriteSpec,
    get_validated_files,
    has_undecryptable_token,
    rewrite_archive,
)
from tallymill.jobs.verification import UnverifiedCopy
from tallymill.operators.joins import skew_safe_join
from tallymill.runtime.session import can_broadcast, task_count
from tallymill.runtime.workspace import Workspace
from tallymill.sources.archive import Archive
from tallymill.sources.editions import Edition
from tallymill.sources.runs import HeaderRules, RunFiles


def erase_users(
    records: DataFrame,
    addresses: DataFrame,
    domains: Sequence[str],
    key: FernetKey,
    codebook: Codebook,
    output: str,
) -> Edition:
    """Rewrite the archive without the users matching the given email addresses or domains.

    ``records`` must be unique by ``record_id``. ``addresses`` has an ``email`` column and can be
    of any size. A record is erased if its raw, unmasked or decrypted email matches a request,
    ignoring case. If the key cannot decrypt a token, the record is kept and flagged ``unreadable``.

    The edition contains the remaining ``records`` unchanged, the same records as CSV exports in
    ``archive``, and a ``report`` of counts per export. It is published only if a read-back of those
    exports finds no user who should have been erased. The caller must delete the old archive.
    """
    validate_user_layout(records)
    spark = records.sparkSession
    email = F.col("email")
    with Workspace(spark, "erasure") as workspace, Edition(spark, output) as edition:
        match_record_ids = _build_erasure_matcher(addresses, domains, workspace)

        def find_ids_to_erase(df: DataFrame) -> DataFrame:
            return match_record_ids(
                df.withColumn(
                    "reading", F.explode(_decode_email_candidates(key, codebook))
                )
            )

        is_undecryptable = looks_like_token(email) & key.decrypt(unwrap(email)).isNull()
        remaining = records.join(
            workspace.store_new(find_ids_to_erase(records)), "record_id", "anti"
        )
        remaining = remaining.withColumn(
            "unreadable", is_undecryptable.eqNullSafe(True)
        )
        remaining = edition.write("records", remaining)
        edition.write("report", _build_erasure_report(records, remaining))
        archive = Archive(spark, edition.path("archive"))
        archive.restore(remaining)
        if not find_ids_to_erase(archive.records()).isEmpty():
            raise UnverifiedCopy(
                f"{archive.root} still holds a user who was to be erased"
            )
    return edition


def erase_from_archive(
    archive: Archive,
    addresses: DataFrame,
    domains: Sequence[str],
    key: FernetKey,
    codebook: Codebook,
    output: str,
    headers: HeaderRules = None,
) -> Edition:
    """Like ``erase_users``, but for any export schema: erase a record if any cell matches.

    All other records are kept verbatim, with their original headers and order. The edition
    contains the new ``archive`` and the ``report``.
    """
    spark = archive.spark
    files = get_validated_files(archive, archive.runs(), headers)
    with Workspace(spark, "erasure") as workspace, Edition(spark, output) as edition:
        match_record_ids = _build_erasure_matcher(addresses, domains, workspace)

        def find_ids_to_erase(exports: RunFiles) -> DataFrame:
            cells = (
                exports.records()
                .filter("NOT is_header")
                .withColumn("email", F.explode("cells"))
            )
            decoded = cells.select(
                "record_id",
                F.explode(_decode_email_candidates(key, codebook)).alias("reading"),
            )
            return match_record_ids(decoded.filter(F.col("reading").contains("@")))

        ids_to_erase = workspace.store_new(
            find_ids_to_erase(files).withColumn("goes", F.lit(True))
        )
        if can_broadcast(ids_to_erase):
            flagged = files.records().join(
                F.broadcast(ids_to_erase), "record_id", "left"
            )
        else:
            flagged = files.records().join(ids_to_erase, "record_id", "left")
            flagged = flagged.repartition(task_count(spark), "split")
        cells = F.col("cells")
        spec = RewriteSpec(
            F.col("record"),
            cells,
            cells,
            has_undecryptable_token(key),
            F.isnotnull("goes"),
        )
        if not find_ids_to_erase(
            rewrite_archive(files, flagged, spec, edition)
        ).isEmpty():
            raise UnverifiedCopy(
                f"{edition.folder} still holds a user who was to be erased"
            )
    return edition


def _build_erasure_matcher(
    addresses: DataFrame, domains: Sequence[str], workspace: Workspace
) -> Callable[[DataFrame], DataFrame]:
    """Build a function returning each ``record_id`` whose email (``reading``) matches a request."""
    secret = secrets.token_bytes(32)
    decoded_email = F.col("reading")
    suffixes = nested_literal(
        [f"@{domain.lower().removeprefix('@')}" for domain in domains], "array<string>"
    )
    in_domain = F.exists(suffixes, lambda suffix: decoded_email.endswith(suffix)).alias(
        "in_domain"
    )

    def hash_email(email: Column) -> Column:
        salted = F.concat(F.lit(secret), email.cast("binary"))
        return F.unhex(F.sha2(salted, 256)).alias("digest")

    requested_digests = workspace.store_new(
        addresses.select(hash_email(lower_case(F.col("email")))).distinct()
    )

    def match_record_ids(df: DataFrame) -> DataFrame:
        digests = workspace.store_new(
            df.select("record_id", hash_email(decoded_email), in_domain)
        )
        address_matches = skew_safe_join(digests, requested_digests, "digest", "semi")
        return (
            address_matches.unionByName(digests.filter("in_domain"))
            .select("record_id")
            .distinct()
        )

    return match_record_ids


def _decode_email_candidates(key: FernetKey, codebook: Codebook) -> Column:
    """Return the lowercased candidates for ``email``: decrypted, or else raw and unmasked."""
    email = F.col("email")
    decrypted = F.array(key.decrypt(unwrap(email)))
    raw_and_unmasked = F.array(email, codebook.unmask(email))
    candidates = F.when(looks_like_token(email), decrypted).otherwise(raw_and_unmasked)
    return F.transform(
        F.array_compact(candidates), lambda candidate: lower_case(candidate)
    )


def _build_erasure_report(records: DataFrame, remaining: DataFrame) -> DataFrame:
    counts = F.count("*").alias("remaining"), F.count_if("unreadable").alias(
        "unreadable"
    )
    return (
        records.groupBy("file_name")
        .count()
        .join(remaining.groupBy("file_name").agg(*counts), "file_name", "left")
        .fillna(0)
        .selectExpr(
            "file_name", "count - remaining AS erased", "remaining", "unreadable"
        )
    )
