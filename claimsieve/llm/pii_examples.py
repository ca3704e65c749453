"""A small, fully synthetic labelled dataset for bootstrapping a PII tagger.

Each line mixes random words with values generated from the templates below. The tagger uses word
shapes rather than words, so the lines need not be in a real language. Add hand-labelled rows to
cover other formats.
"""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession

from claimsieve.llm.word_shapes import CUES

EXAMPLE_SCHEMA = "text string, spans array<struct<kind:string, start:long, end:long>>"
SYNTHETIC_ROWS = 3000

# Template placeholders use these alphabets: <d3> is three digits, <a2-9> is two to nine letters.
# <secret> is a cue word from the group of that name. The labelled span is delimited by « and ».
_ALPHABETS = {
    "d": string.digits,
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "x": string.digits + "abcdef",
    "U": string.ascii_uppercase + "234567",
    "w": string.ascii_letters + string.digits,
}
_TEMPLATES = {
    "mailbox": (
        "«<a2-10>@<a3-10>.<a2-3>»",
        "«<a1-8>.<a2-9>@<a3-9>.<a2-8>.<a2-3>»",
        "«<a3-8>.<d1-4>@<a3-6><d1>.<a4-8>.<a2-3>»",
        "«<A1><a2-7>_<a2-6><d0-2>@<a2-6>-<a3-6>.<a2-3>»",
        "«<a3-9> [at] <a3-9> [dot] <a2-3>»",
        "«<a3-9>(at)<a3-9>.<a2-3>»",
    ),
    "host": (
        "«<d2-3>.<d1-3>.<d1-3>.<d1-3>»",
        "«<d1-3>.<d2-3>.<d2-3>.<d2-3>»",
        "«<x4>:<x3-4>:<x1-4>:<x4>:<x1-4>:<x4>:<x3-4>:<x4>»",
    ),
    "account": (
        "«<d15-16>»",
        "«<d4> <d4> <d4> <d4>»",
        "«<d4>-<d4>-<d4>-<d4>»",
        "«<d3>-<d2>-<d4>»",
        "«<A2><d2> <d4> <d4> <d4> <d4> <d2>»",
        "<account>: «<A2><d18-22>»",
        "<account> «<d8-12>»",
    ),
    "telephone": (
        "«+<d1-2> (<d3>) <d3>-<d4>»",
        "«+<d2> <d2-3> <d3-4> <d4>»",
        "«+<d10-13>»",
        "«(<d3>) <d3>-<d4>»",
        "«<d3>-<d3>-<d4>»",
        "«0<d1> <d2> <d2> <d2> <d2>»",
        "<telephone>: «0<d2-4> <d6-8>»",
        "<telephone> «<d3>-<d4>»",
    ),
    "secret": (
        "<secret>=«<x12-40>»",
        '<secret> = "«<x16-64>»"',
        "<secret> = '«<w12-40>»'",
        "<secret>: «<w7-20><d1>»",
        "<a3-6>_<secret>=«<w10-32>»",
        "«AKIA<U16>»",
        "«ghp_<w36>»",
        "«sk-<w24-48>»",
    ),
    "person": (
        "<person>. «<A1><a2-9>»",
        "<person> «<A1><a2-9>»",
        "<person>. «<A1><a2-8> <A1><a3-9>»",
    ),
}
_NON_PII_TEMPLATES = (
    "<d1-4>",
    "<d5-10>",
    "<d1-3>.<d1-2>",
    "<d1>.<d1>.",
    "$<d1-3>,<d3>.<d2>",
    "<d1-3>,<d3>,<d3>",
    "<d1-2>%",
    "(<d4>)",
    "[<d1-2>]",
    "<d4>-<d4>",
    "<d1-3>-<d1-3>",
    "<d1-3> <d1-3> <d1-3>",
    "<d4>-<d2>-<d2>",
    "<d1-2>/<d1-2>/<d4>",
    "<d2>.<d2>.<d4>",
    "<d2>:<d2>:<d2>",
    "<d1-2>:<d2>",
    "v<d1>.<d1-2>.<d1-2>",
    "<harmless> <d1>.<d1-2>.<d1-2>",
    "<harmless> <d1-2>",
    "<harmless> <x7-40>",
    "<harmless> 978-<d1>-<d3>-<d5>-<d1>",
    "<A2-4> <A2>-<A2> <d1>.<d1>",
    "<A1-5><d1-3>",
    "<A8-24>",
    "<a14-30>",
    "<a3-8><A1><a3-8><A1><a3-8>",
    "<a2-8>_<a2-8>=<d1-4>",
    '<a3-8> = "<a3-9>"',
    "@<a4-10>",
    "<A0-1><a3-9>.<a2-4>",
    "<A0-1><a2-9>.<a1-9> <A0-1><a2-9>.<a2-3> <A0-1><a2-9>.<a2-3>",
    "<a2-9>,<a1-9>",
    "https://<a3-9>.<a4-8>.<a2-3>/<a2-8>/<d1-5>?<a2-5>=<a1-6>",
    *[f"<{group}>" for group in CUES if group != "person"],
)
_PLACEHOLDER_PATTERN = re.compile(r"<([A-Za-z]+)(\d+)?-?(\d+)?>")
_ENDINGS = ["", ",", ".", ";", ":", "?", ")", "'s"]
_ENDING_WEIGHTS = [70, 10, 12, 1, 1, 1, 1, 1]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = SYNTHETIC_ROWS, seed: int = 0
) -> DataFrame:
    """Generate lines of `text` with labelled `spans`. The output is deterministic for a given seed."""
    rng = random.Random(seed)
    return spark.createDataFrame(
        [_generate_labelled_line(rng) for _ in range(num_rows)], EXAMPLE_SCHEMA
    )


def _generate_labelled_line(
    rng: random.Random,
) -> tuple[str, list[tuple[str, int, int]]]:
    parts = [(None, _generate_word(rng)) for _ in range(rng.randint(0, 9))]
    parts += [(None, rng.choice(_NON_PII_TEMPLATES)) for _ in range(rng.randint(0, 2))]
    kinds = rng.choices(
        list(_TEMPLATES), list(map(len, _TEMPLATES.values())), k=rng.randint(0, 3)
    )
    parts += [(kind, rng.choice(_TEMPLATES[kind])) for kind in kinds]
    rng.shuffle(parts)

    # Mimic noisy web text with occasional all-caps lines and random punctuation.
    is_uppercase = rng.random() < 0.08
    is_noisy = rng.random() < 0.12
    text, spans = "", []
    for kind, template in parts:
        rendered = _PLACEHOLDER_PATTERN.sub(
            lambda match: _fill_placeholder(rng, *match.groups()), template
        )
        if kind:
            spans.append(
                (
                    kind,
                    len(text) + rendered.index("«"),
                    len(text) + rendered.index("»") - 1,
                )
            )
        noise = rng.choice(string.punctuation) * rng.randint(1, 3)
        ending = noise if is_noisy else rng.choices(_ENDINGS, _ENDING_WEIGHTS)[0]
        text += re.sub("[«»]", "", rendered) + ending + " "
    return (text.upper() if is_uppercase else text).rstrip(), spans


def _generate_word(rng: random.Random) -> str:
    length = min(1 + int(rng.expovariate(0.22)), 30)
    word = "".join(rng.choices("aabcdeeefhiilnoorsttuéü", k=length))
    return word.capitalize() if rng.random() < 0.2 else word


def _fill_placeholder(
    rng: random.Random, name: str, min_length: str | None, max_length: str | None
) -> str:
    if name in CUES:
        cue = rng.choice(CUES[name])
        return cue.capitalize() if name == "person" or rng.random() < 0.3 else cue
    length = rng.randint(int(min_length), int(max_length or min_length))
    return "".join(rng.choices(_ALPHABETS[name], k=length))
