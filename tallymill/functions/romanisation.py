"""The default Russian-to-Latin transliteration table."""

# Transliteration of each lowercase Russian letter. The hard and soft signs are dropped.
_LOWERCASE_TO_LATIN = {
    "а": "a",
    "б": "b",
    "в": "v",
    "г": "g",
    "д": "d",
    "е": "e",
    "ё": "e",
    "ж": "zh",
    "з": "z",
    "и": "i",
    "й": "y",
    "к": "k",
    "л": "l",
    "м": "m",
    "н": "n",
    "о": "o",
    "п": "p",
    "р": "r",
    "с": "s",
    "т": "t",
    "у": "u",
    "ф": "f",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ы": "y",
    "ь": "",
    "э": "e",
    "ю": "yu",
    "я": "ya",
}

# The hard and soft signs never start a word, so their capitals are unmapped and pass through.
RUSSIAN_TO_LATIN = _LOWERCASE_TO_LATIN | {
    letter.upper(): latin.capitalize()
    for letter, latin in _LOWERCASE_TO_LATIN.items()
    if latin
}
