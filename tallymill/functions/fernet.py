"""Fernet encryption implemented with Spark's built-in AES and SHA-256 expressions.

A token is the padded base64url encoding of

    0x80 | timestamp (8 bytes) | IV (16) | AES-128-CBC ciphertext (16n) | HMAC-SHA256 (32)

so tokens are interoperable with any other Fernet implementation.

Spark initialises a new cipher for every AES call, which dominates the cost for short cells. The
``*_cells`` methods therefore batch a record's cells into fixed-size slots of one CBC message.
In CBC each ciphertext block is the IV for the next, so every slot is also a standalone message.

The key is embedded in the query plan as a literal. Sessions from ``build_session`` redact it in
printed plans; in other sessions, treat plans and event logs as secret.
"""

import base64
import re
import secrets
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.binding import bind
from tallymill.functions.parsing import matches_fully

TOKEN_PREFIX = "gAAAAA"

_KEY_BYTES = 32
_VERSION = b"\x80"
_HEADER_BYTES = 9
_AES_BLOCK_BYTES = 16
_SIGNATURE_BYTES = 32
_MIN_TOKEN_BYTES = _HEADER_BYTES + 2 * _AES_BLOCK_BYTES + _SIGNATURE_BYTES
_SHA256_BLOCK_BYTES = 64
# A slot fits an IV and seven blocks. Longer cells fall back to a separate AES call.
_SLOT_BYTES = 8 * _AES_BLOCK_BYTES
_PADDING_BYTES = "".join(map(chr, range(1, _AES_BLOCK_BYTES + 1)))
# Require the unused bits before the padding to be zero so each token has one canonical encoding.
# Repeating \w alone matches much faster than repeating a character class with several ranges.
_BASE64URL_PATTERN = r"\w*+(?:-\w*+)*+(?:(?<=[AQgw])==|(?<=[AEIMQUYcgkosw048])=)?"


@dataclass(frozen=True)
class FernetKey:
    """A 32-byte Fernet key: a 16-byte signing key followed by a 16-byte encryption key."""

    secret: bytes = field(repr=False)

    def __post_init__(self) -> None:
        if not isinstance(self.secret, bytes) or len(self.secret) != _KEY_BYTES:
            raise ValueError(f"a Fernet key is exactly {_KEY_BYTES} bytes")

    @classmethod
    def generate(cls) -> "FernetKey":
        """Generate a random key."""
        return cls(secrets.token_bytes(_KEY_BYTES))

    @classmethod
    def from_text(cls, text: str) -> "FernetKey":
        """Parse a key from its standard base64url encoding."""
        if not re.fullmatch(r"[A-Za-z0-9_-]{43}=", text.strip()):
            raise ValueError(
                "a written Fernet key is 44 characters of padded base64url"
            )
        return cls(base64.urlsafe_b64decode(text.strip()))

    def to_text(self) -> str:
        """Return the base64url encoding accepted by ``from_text``."""
        return base64.urlsafe_b64encode(self.secret).decode()

    def encrypt(self, content: Column) -> Column:
        """Encrypt a string or binary value into a token with a unique IV. Nulls are preserved."""
        return self._token(self._sealed(content.cast("binary")))

    def decrypt_bytes(self, token: Column) -> Column:
        """Decrypt a token to bytes. Return null if it is malformed or not signed by this key."""
        return F.try_aes_decrypt(self._verified(token), *self._cipher())

    def decrypt(self, token: Column) -> Column:
        """Like ``decrypt_bytes``, but decode to a string. Invalid UTF-8 yields null."""
        return _try_decode_utf8(self.decrypt_bytes(token))

    def encrypt_cells(self, plaintexts: Column) -> Column:
        """Encrypt each array element, batching all short elements into one AES call.

        The batched message has an unpredictable IV. Each subsequent cell uses the last ciphertext
        block of the previous slot as its IV; that block holds only padding and is part of no other
        token.
        """

        def pad_to_slot(content: Column) -> Column:
            padding = F.char(_AES_BLOCK_BYTES - F.length(content) % _AES_BLOCK_BYTES)
            return F.rpad(
                content, _SLOT_BYTES, F.repeat(padding, _SLOT_BYTES).cast("binary")
            )

        def build_token(batch: Column, content: Column, index: Column) -> Column:
            size = (
                F.length(content)
                - F.length(content) % _AES_BLOCK_BYTES
                + 2 * _AES_BLOCK_BYTES
            )
            slot_payload = F.when(
                size <= _SLOT_BYTES, F.substring(batch, index * _SLOT_BYTES + 1, size)
            )
            return self._token(slot_payload.otherwise(self._sealed(content)))

        def encrypt_batch(cells: Column) -> Column:
            encrypted = bind(
                _concat_slots(F.transform(cells, pad_to_slot)), self._sealed
            )
            return bind(
                encrypted,
                lambda batch: F.transform(cells, lambda c, i: build_token(batch, c, i)),
            )

        return bind(plaintexts.cast("array<binary>"), encrypt_batch)

    def decrypt_cells_bytes(self, tokens: Column) -> Column:
        """Apply ``decrypt_bytes`` to each array element, batching short ones into one AES call."""
        # Appended so the batched message ends with the valid padding that AES decryption requires.
        padding_trailer = F.aes_encrypt(
            F.lit(b""), *self._cipher(), F.lit(bytes(_AES_BLOCK_BYTES))
        )
        zero_fill = F.lit(bytes(_SLOT_BYTES))

        def extract_plaintext(batch: Column, payload: Column, index: Column) -> Column:
            size = F.length(payload)
            padded = F.substring(
                batch, index * _SLOT_BYTES + 1, size - _AES_BLOCK_BYTES
            )
            unbatched = F.when(
                size > _SLOT_BYTES, F.try_aes_decrypt(payload, *self._cipher())
            )
            return unbatched.when(
                size % _AES_BLOCK_BYTES == 0, bind(padded, _remove_pkcs7_padding)
            )

        def decrypt_batch(payloads: Column) -> Column:
            slots = F.transform(
                payloads, lambda payload: F.rpad(payload, _SLOT_BYTES, zero_fill)
            )
            decrypted = F.aes_decrypt(
                F.concat(_concat_slots(slots), padding_trailer), *self._cipher()
            )
            return bind(
                decrypted,
                lambda batch: F.transform(
                    payloads, lambda p, i: extract_plaintext(batch, p, i)
                ),
            )

        return bind(
            F.transform(tokens, lambda token: self._verified(token)), decrypt_batch
        )

    def decrypt_cells(self, tokens: Column) -> Column:
        """Like ``decrypt_cells_bytes``, but decode to strings. Invalid UTF-8 yields null."""
        return F.transform(self.decrypt_cells_bytes(tokens), _try_decode_utf8)

    def _sealed(self, plaintext: Column) -> Column:
        """Encrypt with a fresh IV and return the payload: the IV followed by the ciphertext."""
        return F.aes_encrypt(plaintext, *self._cipher(), _generate_iv(plaintext))

    def _token(self, payload: Column) -> Column:
        timestamp = F.unhex(
            F.lpad(F.hex(F.unix_seconds(F.current_timestamp())), 16, "0")
        )
        body = F.concat(F.lit(_VERSION), timestamp, payload)
        return _to_base64url(
            bind(body, lambda message: F.concat(message, self._signature(message)))
        )

    def _verified(self, token: Column) -> Column:
        """Return a token's IV and ciphertext, or null if it is malformed or not signed by this key."""

        def verify_and_extract(token_bytes: Column) -> Column:
            body_length = F.length(token_bytes) - _SIGNATURE_BYTES
            body = F.substring(token_bytes, 1, body_length)
            is_valid = (
                (F.length(token_bytes) >= _MIN_TOKEN_BYTES)
                & (F.substring(token_bytes, 1, 1) == F.lit(_VERSION))
                & (F.substr(token_bytes, body_length + 1) == self._signature(body))
            )
            return F.when(is_valid, F.substr(body, F.lit(_HEADER_BYTES + 1)))

        return bind(_from_base64url(token), verify_and_extract)

    def _cipher(self) -> tuple[Column, Column, Column]:
        return F.lit(self.secret[16:]), F.lit("CBC"), F.lit("PKCS")

    def _signature(self, body: Column) -> Column:
        """Compute HMAC-SHA256 as defined by RFC 2104."""
        key_block = self.secret[:16].ljust(_SHA256_BLOCK_BYTES, b"\0")
        digest = body
        for pad in (0x36, 0x5C):
            padded_key = F.lit(bytes(byte ^ pad for byte in key_block))
            digest = F.unhex(F.sha2(F.concat(padded_key, digest), 256))
        return digest


def unwrap(cell: Column) -> Column:
    """Strip the ``b'...'`` wrapper that Python adds when converting bytes to a string."""
    is_wrapped = cell.startswith("b'") & cell.endswith("'")
    return F.when(is_wrapped, F.substring(cell, 3, F.length(cell) - 3)).otherwise(cell)


def looks_like_token(cell: Column) -> Column:
    """Return whether the cell has a bare or wrapped token prefix. The token is not verified."""
    return cell.startswith(TOKEN_PREFIX) | cell.startswith(f"b'{TOKEN_PREFIX}")


def _try_decode_utf8(content: Column) -> Column:
    return F.try_validate_utf8(content.cast("string"))


def _concat_slots(slots: Column) -> Column:
    """Concatenate the slots, replacing nulls with filler bytes. The casts do not alter the bytes."""
    return F.array_join(slots.cast("array<string>"), "", "-" * _SLOT_BYTES).cast(
        "binary"
    )


def _remove_pkcs7_padding(padded: Column) -> Column:
    """Remove PKCS #7 padding (n bytes of value n). Return null if the padding is invalid."""
    last_byte = F.substring(padded, -1, 1).cast("string")

    def strip_padding(pad_length: Column) -> Column:
        has_valid_padding = (pad_length > 0) & padded.cast("string").endswith(
            F.repeat(last_byte, pad_length)
        )
        return F.when(
            has_valid_padding, F.substring(padded, 1, F.length(padded) - pad_length)
        )

    return bind(F.instr(F.lit(_PADDING_BYTES), last_byte), strip_padding)


def _generate_iv(plaintext: Column) -> Column:
    """Derive an unpredictable IV by hashing a fresh secret, a per-row UUID and the plaintext.

    Spark's default IVs come from one generator per JVM, where lock contention halves throughput.
    Spark would also encrypt a constant input only once and reuse the result for all rows.
    """
    secret = F.lit(secrets.token_bytes(_AES_BLOCK_BYTES))
    digest = F.sha2(F.concat(secret, F.uuid().cast("binary"), plaintext), 256)
    return F.unhex(F.substring(digest, 1, 2 * _AES_BLOCK_BYTES))


def _to_base64url(data: Column) -> Column:
    encoded = F.base64(data)
    for old, new in (("\r\n", ""), ("+", "-"), ("/", "_")):
        encoded = F.replace(encoded, F.lit(old), F.lit(new))
    return encoded


def _from_base64url(encoded: Column) -> Column:
    is_valid = (F.octet_length(encoded) % 4 == 0) & matches_fully(
        encoded, _BASE64URL_PATTERN
    )
    standard_base64 = F.replace(
        F.replace(encoded, F.lit("-"), F.lit("+")), F.lit("_"), F.lit("/")
    )
    return F.unbase64(F.when(is_valid, standard_base64))
