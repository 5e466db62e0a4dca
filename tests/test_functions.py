"""Test column expressions."""

import base64
import hmac
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tallymill.functions.export_names import build_export_name, protected_name
from tallymill.functions.fernet import FernetKey, unwrap
from tallymill.functions.masking import ALPHABET, Codebook
from tallymill.functions.parsing import parse_date, parse_integer
from tallymill.functions.romanisation import RUSSIAN_TO_LATIN
from tallymill.functions.text import strip_whitespace, replace_chars, upper_case
from tallymill.functions.times import hour_start, time_bucket
from tests.odd_rows import EDGE_CASE_TEXTS

# Test vector from the Fernet specification. The key is public and protects no real data.
SPEC_KEY = FernetKey.from_text("cw_0x689RpI-jtRR7oE8h_eQsKImvJapLeSbXpwF4e4=")
SPEC_TOKEN = (
    "gAAAAAAdwJ6wAAECAwQFBgcICQoLDA0ODy021cpGVWKZ_eEwCGM4BLLF_5CV9dOPmrhuVUPgJobwOz7JcbmrR64jVmpU4I"
    "wqDA=="
)
STRING_ARRAY_TYPE = "array<string>"


@pytest.fixture
def evaluate(table):
    def run(expression, values, data_type="string"):
        df = table(
            list(enumerate(values)), f"place int, value {data_type}"
        ).repartition(2)
        results = df.select("place", expression(F.col("value"))).collect()
        return [result for _, result in sorted(results)]

    return run


def test_integers_are_parsed_strictly(evaluate):
    cases = {
        " +007 ": 7,
        "-2147483648": -(2**31),
        "2147483648": None,
        "7.0": None,
        "7\n": None,
    }
    assert evaluate(lambda text: parse_integer(text, "int"), cases) == list(
        cases.values()
    )


def test_dates_are_parsed_strictly(evaluate):
    texts = [
        "2024-02-29",
        "2023-02-29",
        "2024-2-9",
        "2024",
        "0000-01-01",
        "2024-02-29 ",
    ]
    assert evaluate(parse_date, texts) == [date(2024, 2, 29), *[None] * 5]


def test_only_outer_whitespace_is_stripped(evaluate):
    assert evaluate(strip_whitespace, ["\u00a0\t a\u00a0b \u2003\n"]) == ["a\u00a0b"]


def test_upper_case_uses_full_unicode_case_mapping(evaluate):
    texts = ["straße", "ﬁn", "ıi", "ёж"]
    assert evaluate(upper_case, texts) == [text.upper() for text in texts]


def test_romanisation_expands_drops_or_preserves_characters(evaluate):
    cases = {
        "Дарья": "Darya",
        "ЩИ": "ShchI",
        "Ьь Ъъ-x🎬": "Ь Ъ-x🎬",
        "": "",
        None: None,
    }
    assert evaluate(lambda text: replace_chars(text, RUSSIAN_TO_LATIN), cases) == list(
        cases.values()
    )


def test_replace_chars_is_single_pass(evaluate):
    assert evaluate(
        lambda text: replace_chars(text, {"a": "bb", "b": "a"}), ["ab"]
    ) == ["bba"]
    with pytest.raises(ValueError, match="single character"):
        replace_chars(F.lit("ab"), {"ab": "c"})


def test_time_functions_ignore_daylight_saving(evaluate):
    timestamps = [datetime(2024, 3, 10, 2, 30), datetime(1969, 12, 31, 23, 59, 59, 5)]
    hours = [datetime(2024, 3, 10, 2), datetime(1969, 12, 31, 23)]
    assert evaluate(hour_start, timestamps, "timestamp_ntz") == hours
    assert evaluate(lambda ts: time_bucket(ts, 30), timestamps, "timestamp_ntz") == [
        950021,
        -1,
    ]


def test_masking_round_trips_in_lower_case(evaluate):
    codebook = Codebook.generate()
    texts = [*EDGE_CASE_TEXTS, ALPHABET, ALPHABET.upper()]
    masked = evaluate(codebook.mask, texts)
    assert masked == [
        text.lower().translate(str.maketrans(codebook.codes)) for text in texts
    ]
    assert evaluate(codebook.unmask, masked) == [text.lower() for text in texts]


def test_codebook_handles_regex_metacharacters_and_long_cells(evaluate):
    codebook = Codebook({"1": "\\E(", "2": ".*", "a": "\\Q"})
    assert evaluate(codebook.unmask, ["\\E(.*\\Q.\\"]) == ["12a.\\"]
    cells = [".*\\E(" * 50_000, "", "xx", ".*\\Q", ".*\n"]
    assert evaluate(codebook.is_masked_number, cells) == [
        True,
        False,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "codes", [{}, {"a": ""}, {"a": "x", "b": "xy"}, {"a": "x", "b": "x"}]
)
def test_ambiguous_codebooks_are_rejected(codes):
    with pytest.raises(ValueError, match="code"):
        Codebook(codes)


def test_decrypts_fernet_spec_token(evaluate):
    cells = [SPEC_TOKEN, f"b'{SPEC_TOKEN}'"]
    assert evaluate(lambda cell: SPEC_KEY.decrypt(unwrap(cell)), cells) == [
        "hello",
        "hello",
    ]


def test_tokens_are_distinct_signed_and_reversible(evaluate):
    texts = [*EDGE_CASE_TEXTS, "same", "same", "x" * 15, "x" * 16, "я" * 5_000]
    tokens = evaluate(SPEC_KEY.encrypt, texts)
    assert len(set(tokens)) == len(texts)
    for text, token in zip(texts, tokens, strict=True):
        raw = base64.urlsafe_b64decode(token)
        assert base64.urlsafe_b64encode(raw).decode() == token
        assert len(raw) == 73 + 16 * (len(text.encode()) // 16)
        assert raw[-32:] == hmac.digest(SPEC_KEY.secret[:16], raw[:-32], "sha256")
    assert evaluate(SPEC_KEY.decrypt, tokens) == texts


def test_encrypting_literal_yields_unique_token_per_cell(spark):
    tokens_df = spark.range(20).select(
        SPEC_KEY.encrypt(F.lit("x")), SPEC_KEY.encrypt(F.lit("x"))
    )
    assert len({token for row in tokens_df.collect() for token in row}) == 40


def test_corrupted_tokens_decrypt_to_null(evaluate):
    # Intentionally corrupted variants of the specification's token.
    tampered = [
        SPEC_TOKEN[:index]
        + ("B" if SPEC_TOKEN[index] == "A" else "A")
        + SPEC_TOKEN[index + 1 :]
        for index in range(len(SPEC_TOKEN))
    ]
    truncated = [SPEC_TOKEN[:length] for length in range(len(SPEC_TOKEN))]
    malformed = [
        SPEC_TOKEN + "\n",
        " " + SPEC_TOKEN,
        SPEC_TOKEN * 2,
        SPEC_TOKEN.replace("_", "/"),
    ]
    assert set(
        evaluate(
            SPEC_KEY.decrypt, [*tampered, *truncated, *malformed, "====", "ёж", None]
        )
    ) == {None}


def test_decrypt_returns_null_for_wrong_key_or_non_utf8_plaintext(evaluate):
    assert evaluate(FernetKey.generate().decrypt, [SPEC_TOKEN]) == [None]
    tokens = evaluate(SPEC_KEY.encrypt, [b"\xff\xfe"], "binary")
    assert evaluate(SPEC_KEY.decrypt, tokens) == [None]
    assert evaluate(SPEC_KEY.decrypt_bytes, tokens) == [b"\xff\xfe"]


def test_batch_encryption_produces_standard_tokens(evaluate):
    texts = [
        *EDGE_CASE_TEXTS,
        "same",
        None,
        "same",
        *("x" * n for n in range(150)),
        "я" * 5_000,
    ]
    first, second, *rest = evaluate(
        SPEC_KEY.encrypt_cells, [texts, texts, [], None], STRING_ARRAY_TYPE
    )
    assert rest == [[], None] and evaluate(SPEC_KEY.decrypt, first) == texts
    ivs = {base64.urlsafe_b64decode(token)[9:25] for token in first + second if token}
    assert len(ivs) == 2 * sum(text is not None for text in texts)
    records = [first, evaluate(SPEC_KEY.encrypt, texts), [], None]
    assert evaluate(SPEC_KEY.decrypt_cells, records, STRING_ARRAY_TYPE) == [
        texts,
        texts,
        [],
        None,
    ]


def test_invalid_token_does_not_affect_other_cells_in_record(evaluate):
    def build_signed_token(ciphertext):
        body = b"\x80" + bytes(8) + ciphertext
        signature = hmac.digest(SPEC_KEY.secret[:16], body, "sha256")
        return base64.urlsafe_b64encode(body + signature).decode()

    # Synthetic tokens with valid signatures but an arbitrary final padding byte or a partial block.
    blocks = [bytes([n] * 16) for n in range(256)] + [
        bytes(15) + bytes([n]) for n in range(256)
    ]
    aes_args = F.lit(SPEC_KEY.secret[16:]), F.lit("CBC")
    ciphertexts = evaluate(
        lambda block: F.aes_encrypt(block, *aes_args), blocks, "binary"
    )
    cells = [build_signed_token(ciphertext[:32]) for ciphertext in ciphertexts] + [
        build_signed_token(ciphertexts[0][:40])
    ]
    cells += [SPEC_TOKEN[:-4], "", "ёж", None, SPEC_TOKEN]
    expected = evaluate(SPEC_KEY.decrypt_bytes, cells)
    assert (
        sum(plaintext is not None for plaintext in expected) == 18
        and expected[-1] == b"hello"
    )
    assert evaluate(SPEC_KEY.decrypt_cells_bytes, [cells], STRING_ARRAY_TYPE) == [
        expected
    ]


def test_keys_are_validated_and_hidden_from_plans_and_repr(spark, capsys):
    for malformed in (b"short", bytes(33), "x" * 32):
        with pytest.raises(ValueError, match="32 bytes"):
            FernetKey(malformed)
    with pytest.raises(ValueError, match="44 characters"):
        FernetKey.from_text("not a key")
    assert FernetKey.from_text(SPEC_KEY.to_text() + "\n") == SPEC_KEY
    spark.range(1).select(
        SPEC_KEY.encrypt(F.col("id").cast("string")).alias("token")
    ).explain()
    assert SPEC_KEY.secret[16:].hex() not in capsys.readouterr().out.lower()
    assert repr(SPEC_KEY) == "FernetKey()"


def test_export_names():
    assert build_export_name(date(2024, 7, 31), protected=False) == "2024-07-31-dev.csv"
    assert (
        build_export_name(date(2024, 7, 31), protected=True, suffix="")
        == "2024-07-31-dev_safe"
    )
    assert protected_name("a.csv.csv") == "a.csv_safe.csv"
