"""Fixed job parameters used by the built-in queries."""

from datetime import date

from tallymill.functions.fernet import FernetKey

AS_OF_DATE = date(2024, 7, 31)
LAST_YEAR = (date(2023, 1, 1), date(2023, 12, 31))
SEED = 42

# Publicly known keys (bytes 0-31 and 32-63) for sample data only. They provide no security.
SAMPLE_KEY = FernetKey(bytes(range(32)))
NEXT_SAMPLE_KEY = FernetKey(bytes(range(32, 64)))
