"""Synthetic training data for the PII tagger, for teams that have no labelled data of their own yet.

Each line mixes random filler words with values generated from the templates below. In a template, ``#`` is a digit,
``^`` an uppercase letter, ``~`` a hexadecimal digit, ``<w>`` a word, ``<W>`` a capitalised word, ``<n>`` a number
below 256, and any other name in angle brackets a cue word from that group. Braces mark the PII span.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from facetframe.llm.word_shapes import CUE_WORDS

EXAMPLE_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

PII_FORMATS = {
    "mailbox": (
        "{<w>@<w>.<domain>}",
        "{<w>.<w>@<w>.<w>}",
        "{<w>.<n>@<w>#.<w>.<domain>}",
        "{<w>##@<w>-<w>.<domain>}",
        "{<w> at <w> dot <domain>}",
        "{<w> dot <w> at <w> dot <domain>}",
        "{<w>[at]<w>[dot]<domain>}",
        "{<w> [at] <w> [dot] <domain>}",
        "{<w>.<w> [at] <w> [dot] <domain>}",
        "{<w> (at) <w> (dot) <domain>}",
        "{<w> (at) <w>.<domain>}",
        "{<w>(at)<w>.<domain>}",
        "{<w> @ <w>.<domain>}",
    ),
    "telephone": (
        "{+# (###) ###-####}",
        "{+# ### ### ####}",
        "{+## ## #### ####}",
        "{+###########}",
        "{(###) ###-####}",
        "{###-###-####}",
        "{###.###.####}",
        "{0# ## ## ## ##}",
        "<call> {### ### ####}",
        "{0### #######}",
        "<call> {###-####}",
        "<call>: {##########}",
    ),
    "host": (
        "{<n>.<n>.<n>.<n>}",
        "{###.<n>.<n>.<n>}",
        "{~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~:~~~~}",
        "{~~~~:~~~::~~~~:~~~:~~~~}",
        "{~~:~~:~~:~~:~~:~~}",
    ),
    "account": (
        "{################}",
        "{0###############}",
        "{#### #### #### ####}",
        "{####-####-####-####}",
        "{#### ###### #####}",
        "{^^## #### #### #### #### ##}",
        "{^^####################}",
        "{###-##-####}",
    ),
    "person": (
        "<Title>. {<W>}",
        "<Title>. {<W> <W>}",
        "<Title> {<W>}",
        "<Title> {<W> <W>}",
    ),
    "address": (
        "{<n> <W> <Street>}",
        "{#### <W> <W> <Street>}",
        "{<n> <rue> <W> <W>}",
        "{<Rue> <W> <n>}",
    ),
}

NON_PII_FORMATS = (
    *(
        "#",
        "##",
        "###",
        "####",
        "#####",
        "########",
        "##########",
        "#.#",
        "##.##",
        "#,###",
        "#,###,###",
        "## ###",
    ),
    *(
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "##:##",
        "##:##:##",
        "####-####",
        "##-##",
        "<W> ##, ####",
        "(####)",
    ),
    *(
        "19##",
        "20##",
        "20##-##-##",
        "##.##.20##",
        "19##-20##",
        "20## 20## 20## 20##",
        "^^^ ####:20##",
        "#:#",
        "##:#",
    ),
    *("1# 2# 3# 4# 5#", "<n> <n> <n> <n> <n>", "0.###", "0#/0#/19##", "0#:0#"),
    *(
        "$##.##",
        "##%",
        "[##]",
        "#.#.#",
        "v#.##.#",
        "#x#",
        "##<w>",
        "^^-###",
        "<n> <n> <n>",
        "<n>, <n>, <n>",
    ),
    *(
        "<count> #.#",
        "<Count> ########",
        "<count> ###-###",
        "ISBN ###-#-##-######-#",
        "<n> + <n> = <n>",
        "+<n>",
    ),
    *(
        "<W> <W>",
        "<W> <W> <W>",
        "^^^ <W> <W>",
        "^^ ^^-^^ #.#",
        "<n> <W>",
        "<n> <W> <W>",
        "<W>, <W> #.#",
    ),
    *(
        "https://<w>.<domain>/<w>",
        "www.<w>.<domain>",
        "at <w>.<domain>",
        "<w>.<w>(<w>)",
        "<w>_<w>",
        "<w>-<w>",
        "@<w>",
    ),
    *(
        "~~~~~~~",
        "~" * 32,
        f'<w> = "{"~" * 40}"',
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "<w>::<w>",
        "<w>: <n>",
    ),
    *(
        "<w>’<w>",
        "<w>'<w>",
        "«<w>»",
        "<w>—<w>…<w>。<w>、<w>",
        "<w>/<w>/<w>",
        "<w>.<w>.<w>",
        "(<w>)",
        "[<w>]",
        "<w>?",
    ),
    *(
        "at",
        "<w> at <w>",
        "at <W>",
        "at ##:##",
        "dot",
        "<domain>",
        "<street>",
        "<rue>",
        "<call>",
        "## <title>",
    ),
)

_PLACEHOLDER_PATTERN = re.compile(r"<(\w+)>|[#^~]")
_ALPHABETS = {"#": string.digits, "^": string.ascii_uppercase, "~": "0123456789abcdef"}


def generate_synthetic_examples(
    spark: SparkSession, count: int = 6_000, seed: int = 0
) -> DataFrame:
    """Return a DataFrame of ``count`` synthetic lines, each annotated with its PII spans."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [generate_synthetic_line(rng) for _ in range(count)], EXAMPLE_SCHEMA
    )


def generate_synthetic_line(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    """Return a line of filler words mixed with PII and non-PII values, along with its PII spans.

    A small fraction of lines also get spam-like punctuation noise.
    """
    text, spans, is_noisy = "", [], rng.random() < 0.1
    for _ in range(rng.randint(1, 16)):
        random_value = rng.random()
        if random_value < 0.12:
            kind = rng.choice(list(PII_FORMATS))
            prefix, value, _ = re.split(
                "[{}]", _fill_template(rng.choice(PII_FORMATS[kind]), rng)
            )
            spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += prefix + value
        elif random_value < 0.3:
            text += _fill_template(rng.choice(NON_PII_FORMATS), rng)
        else:
            text += rng.choices([str.lower, str.capitalize, str.upper], [20, 4, 1])[0](
                _random_word(rng)
            )
        if is_noisy:
            text += rng.choice(string.punctuation) * rng.randint(1, 3)
        text += rng.choices([" ", ", ", ". ", "; ", " | "], [40, 4, 5, 1, 1])[0]
    return text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    def fill_placeholder(placeholder: re.Match) -> str:
        if not (name := placeholder[1]):
            return rng.choice(_ALPHABETS[placeholder[0]])
        if name == "n":
            return str(rng.randrange(rng.choice([10, 256, 256])))
        word = (
            _random_word(rng) if name in "wW" else rng.choice(CUE_WORDS[name.lower()])
        )
        return word.capitalize() if name[0].isupper() else word

    return _PLACEHOLDER_PATTERN.sub(fill_placeholder, template)


def _random_word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(1, 9)))
