"""Synthetic labelled data for bootstrapping a PII tagger. All values are generated from templates.

Union it with labelled rows from your own corpus to train on additional formats or PII kinds.
"""

from __future__ import annotations

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from landfall.functions.frames import create_local_df
from landfall.llm.pii import is_card_number

EXAMPLES_SCHEMA = "text string, spans array<struct<kind string, start long, end long>>"

# Template placeholders: "#" is a digit, "<b>" a number up to 255, "<n>" a number up to 99,
# "<y>" a year, "<w>" a word, "<t>" a top-level domain and "<h>" four hexadecimal digits.
PII_TEMPLATES = {
    "email": (
        "<w>@<w>.<t>",
        "<w>.<w>@<w>.<t>",
        "<w>_<w><n>@<w>-<w>.<t>",
        "<w>.<n>@<w><n>.<w>.<t>",
        "<w>+<w>@<w>.<w>.<t>",
        "<w>[at]<w>[dot]<t>",
        "<w> [at] <w> [dot] <t>",
        "<w>.<w>(at)<w>.<t>",
    ),
    "ip": (
        "<b>.<b>.<b>.<b>",
        "10.<b>.<b>.<b>",
        "192.168.<n>.<b>",
        "<b>[.]<b>[.]<b>[.]<b>",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "3### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+## ### #######",
        "+###########",
        "+#-###-###-####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "0## #### ####",
        "0# ## ## ## ##",
    ),
}

# Negative examples: numbers and identifiers that are not PII.
NON_PII_TEMPLATES = (
    "<y>",
    "<y>-0#-1#",
    "<n>.<n>.<y>",
    "<n>/<n>/<y>",
    "<y>-<y>",
    "(<y>)",
    "<y> <y> <y> <y>",
    "1#:3#:0#",
    "<n>",
    "<n> <n> <b> <n>",
    "<n>, <b>, ###, ####",
    "[<n>]",
    "<n>%",
    "#.#",
    "#.<n>.<n>",
    "v#.#.#.<n>",
    "<n>.#.#####.####",
    "9##.4##.<b>.7##",
    "#.############",
    "#,###,###.##",
    "$###.##",
    "+<n>.#",
    "<n> + <b> = ###",
    "###-###",
    "####",
    "#####",
    "no. ########",
    "ISBN 978-#-###-#####-#",
    "<h><h>-<h>-<h>-<h>-<h><h><h>",
    '<w> = "<h><h><h><h><h><h><h><h>"',
    "<h>a################e<h>",
    "https://<w>.<w>.<t>/<w>/####",
    "<w>.<t>",
    "<w>-<w>",
    "<w>_<w>.<w>(<w>)",
    "@<w>",
)

_PREFIXES = (
    "at",
    "tel",
    "Tel.",
    "fax:",
    "IP",
    "card",
    "no",
    "mail:",
    "from",
    "to",
    "dot",
    "net",
)
_SUFFIXES = ("",) * 14 + (",", ",", ".", ".", ".\n", "\n", ":", "!", "?", " |", " -")
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "de", "fr", "io")


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 1200, seed: int = 0
) -> DataFrame:
    """Generate short random passages with ``text`` and ``spans`` for ``train_pii_tagger``."""
    rng = random.Random(seed)
    return create_local_df(
        spark, [_generate_example(rng) for _ in range(n_examples)], EXAMPLES_SCHEMA
    )


def _generate_example(rng: random.Random) -> tuple[str, list[dict]]:
    text, spans = "", []
    is_noisy = rng.random() < 0.15
    for _ in range(rng.randint(1, 14)):
        draw = rng.random()
        if draw < 0.14:
            kind = rng.choices(list(PII_TEMPLATES), [3, 2, 2, 4])[0]
            value = _fill_template(rng.choice(PII_TEMPLATES[kind]), rng)
            if kind == "card":
                value = next(
                    filter(
                        is_card_number, (value[:-1] + digit for digit in string.digits)
                    )
                )
            opening, closing = rng.choice([("", "")] * 12 + ["()", "<>", '""'])
            start = len(text) + len(opening)
            spans.append({"kind": kind, "start": start, "end": start + len(value)})
            text += opening + value + closing
        elif draw < 0.28:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), rng)
        else:
            word = rng.choice(_PREFIXES) if draw < 0.4 else _fill_template("<w>", rng)
            text += word.capitalize() if rng.random() < 0.2 else word
        noise = rng.choice("!#$%&*") * rng.randint(1, 3)
        text += noise if is_noisy else rng.choice(_SUFFIXES)
        text += "" if text.endswith("\n") else " "
    return text.upper() if rng.random() < 0.1 else text, spans


def _fill_template(template: str, rng: random.Random) -> str:
    generators = {
        "#": lambda: rng.randrange(10),
        "<b>": lambda: rng.randrange(rng.choice([10, 256, 256, 256])),
        "<n>": lambda: rng.randrange(rng.choice([10, 100])),
        "<y>": lambda: rng.randint(1950, 2030),
        "<w>": lambda: "".join(
            rng.choices(string.ascii_lowercase, k=rng.randint(1, 8))
        ),
        "<t>": lambda: rng.choice(_TOP_LEVEL_DOMAINS),
        "<h>": lambda: f"{rng.getrandbits(16):04x}",
    }
    return re.sub("#|<.>", lambda match: str(generators[match[0]]()), template)
