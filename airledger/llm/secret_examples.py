"""Synthetic training data to bootstrap a secret scanner until a team has triaged findings of its own.

Real credentials can't be shipped, so all values are randomly generated in realistic formats.
"""

import random
import string
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_FINDINGS_SCHEMA = "text string, path string, start long, is_secret boolean"

_HEX = "0123456789abcdef"
_BASE62 = string.ascii_letters + string.digits

# Each context is a (prefix, suffix) pair that surrounds a value.
_CREDENTIAL_CONTEXTS = [
    ('token = "', '"'),
    ("api_key: ", ""),
    ("export SECRET_KEY=", ""),
    ('{"client_secret": "', '"}'),
    ("password = '", "'"),
    ("DB_PASSWORD=", ""),
    ('accessToken := "', '"'),
    ("Authorization: Bearer ", ""),
    ("postgres://app:", "@db.example.org/main"),
]
_DIGEST_CONTEXTS = [
    ("commit ", ""),
    ("sha256: ", ""),
    ('checksum = "', '"'),
    ('"integrity": "', '"'),
    ("request_id=", ""),
    ('ETag: "', '"'),
    ("build_key = ", ""),
    ("public_key: ", ""),
]
_PROSE_CONTEXTS = [("", ""), ("(", ")")]
_PROSE_CREDENTIAL_CONTEXTS = [
    ("my API key is ", ""),
    ("with the token ", ""),
    ("the secret ", ""),
]

_DISTRACTOR_WORDS = [
    "for example",
    "sample",
    "your",
    "build",
    "request",
    "private matters aside",
]

_GENERIC_PATHS = [
    "",
    "",
    "web",
    "forum",
    "src/client.py",
    "lib/session.js",
    "notes.txt",
]
_SETTINGS_PATHS = [".env", "deploy/prod.yaml", "config/settings.py", "app.properties"]
_BENIGN_PATHS = [
    "README.md",
    "docs/setup.md",
    "tests/fixtures/login.json",
    "package-lock.json",
    "dist/app.min.js",
]


def generate_synthetic_findings(
    spark: SparkSession, dictionary: Sequence[str], count: int = 4_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows matching `LABELLED_FINDINGS_SCHEMA`, with dictionary words around each value."""
    rng = random.Random(seed)

    def random_chars(alphabet: str, *lengths: int) -> str:
        return "".join(rng.choices(alphabet, k=rng.choice(lengths)))

    def random_words(separator: str, min_words: int, max_words: int) -> str:
        return separator.join(
            rng.choices(dictionary or ["word"], k=rng.randint(min_words, max_words))
        )

    def random_prose() -> str:
        """Generate filler text with occasional distractors, so the model can't rely on a single context word."""
        return " ".join(
            rng.choice([random_words("", 1, 1)] * 100 + _DISTRACTOR_WORDS)
            for _ in range(rng.randint(0, 4))
        )

    def make_opaque_token() -> str:
        return random_chars(
            rng.choice([_HEX, _HEX, _HEX.upper(), _BASE62, _BASE62 + "+/"]),
            16,
            24,
            32,
            40,
            40,
            64,
        )

    def make_formatted_credential() -> str:
        body = "\n".join(
            random_chars(_BASE62 + "+/", 64) for _ in range(rng.randint(1, 8))
        )
        return rng.choice(
            [
                "AKIA"
                + random_chars(
                    string.ascii_uppercase + rng.choice(["", "234567", string.digits]),
                    16,
                ),
                rng.choice(["ghp_", "glpat-", "xoxb-", "sk_live_", "sk-", "AIza"])
                + random_chars(_BASE62, 20, 24, 36, 48),
                "eyJ" + ".".join(random_chars(_BASE62, 20, 43, 90) for _ in range(3)),
                f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----",
            ]
        )

    def make_password() -> str:
        word_password = (
            random_words("", 1, 2).title()
            + random_chars(string.digits, 2, 3, 4)
            + random_chars("!#$", 0, 1)
        )
        return rng.choice(
            [word_password, random_chars(_BASE62 + "!#$%&*", 8, 10, 12, 16, 20)]
        )

    def make_placeholder() -> str:
        name = random_words("_", 1, 3)
        templates = [
            "${%s}",
            "<%s>",
            "your_%s_here",
            "settings.%s",
            "load_%s()",
            "%s",
            "changeme_%s",
            "example-%s",
        ]
        return rng.choice(templates) % rng.choice([name, name.upper()])

    def make_dummy_credential() -> str:
        filler = rng.choice(
            ["x" * 36, "X" * 36, "0" * 36, "1234567890" * 3, string.ascii_lowercase]
        )
        return rng.choice(
            [
                filler,
                "ghp_" + filler,
                "sk-" + filler,
                "AKIA" + filler[:16].upper(),
                make_example_key_id(),
            ]
        )

    def make_example_key_id() -> str:
        return f"AKIA{random_chars(string.ascii_uppercase + '7', 9)}EXAMPLE"

    def make_compound_word() -> str:
        syllables = "".join(
            random_chars("bcdghlmnrst", 1, 2) + random_chars("aeiou", 1)
            for _ in range(rng.randint(12, 16))
        )
        return rng.choice([str, str, str.title, str.upper])(
            rng.choice([syllables, random_words(random_chars("_-/", 0, 1), 4, 7)])
        )

    example_specs: list[tuple[Callable[[], str], list[tuple[str, str]], bool]] = [
        (make_opaque_token, _CREDENTIAL_CONTEXTS + _PROSE_CREDENTIAL_CONTEXTS, True),
        (make_opaque_token, _CREDENTIAL_CONTEXTS, True),
        (make_formatted_credential, _CREDENTIAL_CONTEXTS, True),
        (make_formatted_credential, _PROSE_CONTEXTS, True),
        (make_password, _CREDENTIAL_CONTEXTS, True),
        (make_opaque_token, _DIGEST_CONTEXTS + _PROSE_CONTEXTS, False),
        (make_opaque_token, _DIGEST_CONTEXTS, False),
        (make_placeholder, _CREDENTIAL_CONTEXTS, False),
        (make_dummy_credential, _CREDENTIAL_CONTEXTS + _PROSE_CONTEXTS, False),
        (make_compound_word, _PROSE_CONTEXTS, False),
    ]
    rows = []
    for make_value, contexts, is_secret in rng.choices(example_specs, k=count):
        prefix, suffix = rng.choice(contexts)
        leading_text = f"{random_prose()} {prefix}"
        typical_paths = _SETTINGS_PATHS if is_secret else _BENIGN_PATHS
        path = rng.choice(
            _GENERIC_PATHS * 2 + _SETTINGS_PATHS + _BENIGN_PATHS + typical_paths
        )
        rows.append(
            (
                f"{leading_text}{make_value()}{suffix} {random_prose()}",
                path,
                len(leading_text),
                is_secret,
            )
        )
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), ["text", "path", "start", "is_secret"])
    )
