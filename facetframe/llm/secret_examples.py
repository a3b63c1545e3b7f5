"""Synthetic labelled findings for bootstrapping the secret scanner when no reviewed findings are available.

Every row is generated from hashes of its row ID. No value is, or ever was, a working credential.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    lower,
    pmod,
    regexp_replace,
    repeat,
    replace,
    reverse,
    right,
    sha2,
    split,
    struct,
    translate,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from facetframe.llm.secret_scan import DICTIONARY_WORDS, ISSUER_PREFIXES

_SECRET_NAMES = (
    "token",
    "api_key",
    "apiKey",
    "secret",
    "client_secret",
    "password",
    "DB_PASSWORD",
    "AUTH",
    "pwd",
)
_PASSWORD_NAMES = (
    "password",
    "DB_PASSWORD",
    "passwd",
    "pwd",
    "DB_PASS",
    "passphrase",
    "secret",
)
_LOOKALIKE_NAMES = (
    "author",
    "keyword",
    "sort_key",
    "primary_key",
    "max_tokens",
    "token_type",
    "auth_mode",
    "key",
)
_BENIGN_NAMES = (
    "sha256",
    "md5",
    "commit",
    "checksum",
    "etag",
    "request_id",
    "id",
    "integrity",
    "public_key",
    "hash",
)
_OTHER_NAMES = ("name", "title", "class", "src", "data", "label", "image", "handler")
_ASSIGNMENT_OPERATORS = (' = "', '="', ": '", '": "', "=", ": ", " = ", ":", ">")
_QUOTING_ASSIGNMENTS = _ASSIGNMENT_OPERATORS[:4]
_BARE_ASSIGNMENTS = _ASSIGNMENT_OPERATORS[4:8]
_PRIVATE_KEY_TYPES = (
    "PRIVATE KEY",
    "RSA PRIVATE KEY",
    "OPENSSH PRIVATE KEY",
    "PGP PRIVATE KEY BLOCK",
)
_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/client.js",
    "README.md",
    "spec/fixtures/user.json",
)
_OTHER_PATHS = (
    "",
    "",
    "web",
    "forum",
    "src/main.py",
    "lib/client.go",
    ".env",
    "config/production.yml",
    "settings.py",
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings with the columns ``value``, ``before``, ``after``, ``path`` and ``is_secret``."""

    def rand_int(upper_bound: int, salt: str) -> Column:
        return pmod(xxhash64("id", lit(f"{salt} {seed}")), lit(upper_bound)).cast("int")

    def choose(options: Sequence[str | Column], salt: str) -> Column:
        return get(array(*map(lit, options)), rand_int(len(options), salt))

    def rand_prefix(column: str, min_length: int, max_length: int) -> Column:
        return left(
            column, min_length + rand_int(max_length - min_length + 1, "length")
        )

    def concat(*parts: str | Column) -> Column:
        return F.concat(*map(lit, parts))

    digest = sha2(concat_ws(" ", "id", lit(seed)), 512)
    base64 = regexp_replace(F.base64(unhex(digest)), r"[\s=]", "")
    letters = lower(regexp_replace(base64, "[^A-Za-z]", ""))
    vocabulary = split(lit(" ".join(DICTIONARY_WORDS)), " ")
    df = spark.range(0, count, 1, 1).withColumns(
        {
            "hex": when(rand_int(4, "case") == 0, upper(digest)).otherwise(digest),
            "base64": base64,
            "mixed": translate(base64, "+/", ""),
            "typed": translate(base64, "+/AQgw", "!@#$%*"),
            "letters": letters,
            "words": array(
                *(
                    get(vocabulary, rand_int(len(DICTIONARY_WORDS), f"word {n}"))
                    for n in range(4)
                )
            ),
            "prose": regexp_replace(right(letters, lit(24)), "(.{2,7}?[a-h])", "$1 "),
        }
    )

    hex_token = left("hex", choose([24, 32, 32, 40, 40, 48, 64], "length"))
    words = col("words")
    prose = F.concat("prose", lit(" "))
    uuid = regexp_replace(
        left("hex", lit(32)), "(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    key_type = choose(_PRIVATE_KEY_TYPES, "kind")
    line_break = choose(["\n", "\n", "\\n"], "line break")
    key_header = choose(
        ["", "", concat("Proc-Type: 4,ENCRYPTED", line_break, "DEK-Info: AES-128-CBC")],
        "header",
    )
    key_body = concat(
        line_break,
        key_header,
        repeat(concat(col("base64"), line_break), 1 + rand_int(20, "size")),
    )
    prefixed_credentials = [
        concat(
            choose(ISSUER_PREFIXES[:2], "issuer"), upper(rand_prefix("mixed", 16, 16))
        ),
        concat(choose(ISSUER_PREFIXES[2:], "issuer"), rand_prefix("mixed", 20, 48)),
        concat(
            "eyJ",
            rand_prefix("mixed", 17, 33),
            ".eyJ",
            reverse("mixed"),
            ".",
            right("mixed", lit(43)),
        ),
        concat(
            "-----BEGIN ", key_type, "-----", key_body, "-----END ", key_type, "-----"
        ),
    ]
    identifiers = [
        array_join(words, "_"),
        upper(array_join(F.slice(words, 1, 3), "_")),
        array_join(F.slice(words, 1, 2), ""),
        concat(
            replace(initcap(array_join(words, " ")), lit(" ")),
            choose(["", "", "2", "V10"], "suffix"),
        ),
        concat(
            choose(["/", "https://", ""], "root"),
            array_join(words, "/"),
            choose(["", "/2019/07"], "suffix"),
        ),
        concat(array_join(words, "-"), choose(["", "-2021-03-14"], "suffix")),
    ]
    placeholders = [
        concat("your_", get(words, 0), "_here"),
        concat("${", upper(array_join(words, "_")), "}"),
        concat("<", array_join(words, "-"), ">"),
        concat(
            choose(["", *ISSUER_PREFIXES], "issuer"),
            repeat(choose("xX0*", "filler"), 16 + rand_int(24, "length")),
        ),
        concat(
            choose(ISSUER_PREFIXES, "issuer"),
            upper(rand_prefix("mixed", 9, 9)),
            "EXAMPLE",
        ),
        left(
            choose(
                [string.digits * 4, string.ascii_lowercase, string.hexdigits[:16] * 3],
                "run",
            ),
            8 + rand_int(33, "n"),
        ),
    ]
    expressions = [
        concat(
            array_join(F.slice(words, 1, 2), "_"),
            choose(["()", "(name)", '["name"]'], "call"),
        ),
        concat(
            choose(["self.", "settings.", "$", "os.environ['"], "owner"),
            upper(get(words, 0)),
        ),
        choose(
            [
                "true",
                "False",
                "null",
                "None",
                "Bearer",
                "Basic",
                "-1",
                "...",
                "{",
                "=",
                "***",
            ],
            "constant",
        ),
        rand_int(5_000, "number").cast("string"),
        get(words, 1),
    ]
    word = rand_prefix("letters", 2, 11)
    sentence = concat(initcap(get(words, 0)), " ", trim("prose"))
    long_word = rand_prefix("letters", 16, 40)
    leading_text = choose(["", prose], "lead")
    df = df.withColumns(
        {
            "random": choose(
                [
                    hex_token,
                    hex_token,
                    rand_prefix("mixed", 16, 48),
                    rand_prefix("base64", 24, 64),
                    uuid,
                ],
                "format",
            ),
            "password": choose(
                [
                    rand_prefix("typed", 5, 20),
                    rand_prefix(translate("typed", "BCDEFhi", ".(&)?_-"), 6, 20),
                ],
                "format",
            ),
            "spaced": trim(
                regexp_replace(rand_prefix("typed", 9, 24), "(.{2,6}?[a-m0-9])", "$1 ")
            ),
            "weak": concat(
                choose([word, initcap(word)], "case"),
                rand_int(100, "number").cast("string"),
            ),
            "expression": choose(expressions, "format"),
            "word": concat(
                choose([word, initcap(word)], "case"), choose(["", "", "."], "end")
            ),
            "sentence": choose(
                [sentence, initcap(sentence), concat(sentence, ".")], "format"
            ),
            "issued": choose(prefixed_credentials, "format"),
            "wordy": choose(identifiers, "format"),
            "placeholder": choose(placeholders, "format"),
            "long_word": choose(
                [long_word, initcap(long_word), upper(long_word)], "format"
            ),
            "as_secret": concat(
                leading_text,
                choose(_SECRET_NAMES, "name"),
                choose(_ASSIGNMENT_OPERATORS, "sign"),
            ),
            "as_password": concat(
                leading_text,
                choose(_PASSWORD_NAMES, "name"),
                choose(_ASSIGNMENT_OPERATORS, "sign"),
            ),
            "in_quotes": concat(
                leading_text,
                choose(_PASSWORD_NAMES, "name"),
                choose(_QUOTING_ASSIGNMENTS, "sign"),
            ),
            "unquoted": concat(
                leading_text,
                choose([*_SECRET_NAMES, *_PASSWORD_NAMES], "name"),
                choose(_BARE_ASSIGNMENTS, "sign"),
            ),
            "as_lookalike": concat(
                leading_text,
                choose(_LOOKALIKE_NAMES, "name"),
                choose(_ASSIGNMENT_OPERATORS, "sign"),
            ),
            "as_harmless": concat(
                leading_text,
                choose(_BENIGN_NAMES, "name"),
                choose([*_ASSIGNMENT_OPERATORS, " "], "sign"),
            ),
            "as_other": concat(
                leading_text,
                choose(_OTHER_NAMES, "name"),
                choose(_ASSIGNMENT_OPERATORS, "sign"),
            ),
            "in_url": concat("postgres://", get(words, 3), ":"),
            "in_prose": prose,
            "any_path": choose([*_OTHER_PATHS, *_SAMPLE_PATHS], "path"),
        }
    )

    def make_finding(
        is_secret: bool,
        value_col: str,
        before: Column,
        after: Column = prose,
        path: Column | None = None,
    ):
        path = col("any_path") if path is None else path
        fields = {
            "value": col(value_col),
            "before": before,
            "after": after,
            "path": path,
            "is_secret": lit(is_secret),
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    secret_context, benign_context, other_context, url_context = map(
        col, ("as_secret", "as_harmless", "as_other", "in_url")
    )
    password_context, quoted_context, unquoted_context, lookalike_context = map(
        col, ("as_password", "in_quotes", "unquoted", "as_lookalike")
    )
    any_context = choose([secret_context, other_context, prose], "place")
    trailing_comment = choose(
        ['"  # dummy', '" // a fake sample', '" change it', '" for your account'],
        "remark",
    )
    templates = [
        make_finding(
            True,
            "random",
            secret_context,
            choose([prose, trailing_comment], "end"),
            choose(_OTHER_PATHS, "path"),
        ),
        make_finding(
            True,
            "random",
            choose([secret_context, secret_context, "Authorization: Bearer "], "place"),
        ),
        make_finding(
            True,
            "password",
            choose([secret_context, password_context, url_context], "place"),
        ),
        make_finding(True, "password", password_context),
        make_finding(True, "spaced", quoted_context),
        make_finding(True, "weak", choose([password_context, url_context], "place")),
        make_finding(
            True,
            "issued",
            choose([any_context, any_context, benign_context], "kind of place"),
        ),
        make_finding(False, "random", benign_context),
        make_finding(False, "random", choose([other_context, prose], "place")),
        make_finding(
            False,
            "random",
            secret_context,
            trailing_comment,
            choose(_SAMPLE_PATHS, "path"),
        ),
        make_finding(
            False,
            "placeholder",
            choose([secret_context, secret_context, url_context, prose], "place"),
        ),
        make_finding(False, "wordy", any_context),
        make_finding(
            False,
            "expression",
            choose([unquoted_context, unquoted_context, lookalike_context], "place"),
        ),
        make_finding(
            False, "word", choose([unquoted_context, lookalike_context], "place")
        ),
        make_finding(
            False,
            "sentence",
            choose([quoted_context, secret_context, lookalike_context], "place"),
        ),
        make_finding(False, "long_word", choose([other_context, prose], "place")),
    ]
    return df.select(inline(array(choose(templates, "recipe"))))
