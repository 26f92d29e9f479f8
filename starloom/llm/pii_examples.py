"""Generate labelled PII examples by inserting synthetic values into text from an unlabelled corpus.

PII values are generated in many formats, with and without a preceding context keyword. They are
mixed with hard negatives such as dates, amounts, versions and order numbers.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Iterator
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.batches import MIB, parse_arrow_struct
from starloom.llm.pii_candidates import CONTEXT_KEYWORDS, PII_KINDS, UNITS, passes_luhn
from starloom.llm.sampling import SampleLimit, draw_training_sample
from starloom.operators.reshape import constant_table

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"
CONTEXT_SAMPLE_LIMIT = SampleLimit(docs=1000, text_bytes=8 * MIB)
DEFAULT_NUM_EXAMPLES = 20_000
CONTEXT_WORDS = 6
# A card number with a mistyped digit still leaks most of the real number.
TYPO_RATE = 0.4

# Template placeholders: # is a digit, N a nonzero digit, X a hex digit, O an octet and W a word.
PII_TEMPLATES = {
    "email": (
        *(
            "W@W.com",
            "W.W@W.org",
            "W.##@W#.W.net",
            "W_W+W@W-W.co.uk",
            "W @ W.de",
            "W(at)W.fr",
        ),
        *("W [at] W [dot] com", "W.W{at}W{dot}es", "W at W dot org", "W@W[.]com"),
    ),
    "ip": (
        *("O.O.O.O", "O.O.O.O", "10.0.O.O", "O[.]O[.]O[.]O", "O.O.O[.]O"),
        *(
            "2XXX:XXX:XXXX:X:X:XXXX:XXX:XXXX",
            "2XXX:XXX::XXXX:X",
            "fe80::XXXX:XXXX:XXXX:XXXX",
        ),
    ),
    "card": (
        *(
            "################",
            "################",
            "#### #### #### ####",
            "####-####-####-####",
        ),
        *("####.####.####.####", "3### ###### #####"),
    ),
    "phone": (
        *("+N (###) ###-####", "+N# N## #######", "+N# N ## ## ## ##", "+N##########"),
        *(
            "(N##) ###-####",
            "N##-###-####",
            "N##.###.####",
            "N## ### ####",
            "1-N##-###-####",
        ),
        *(
            "0N ## ## ## ##",
            "0N.##.##.##.##",
            "0N## #######",
            "0N#/#######",
            "0N# #### ####",
        ),
        *("(0N#) #######", "00N# N## ######"),
    ),
}
# These formats are PII only when preceded by a context keyword for their kind.
CONTEXTUAL_PII_TEMPLATES = {
    "card": ("3##############", "4############"),
    "phone": ("N#########", "0N########", "N## ### ###", "N##-####"),
}
NEGATIVE_TEMPLATES = (
    *(
        "20##-0N-1#",
        "1#.0N.20##",
        "0N/2#/19##",
        "20##-0N-2# 1#:3#:4#",
        "19##-20##",
        "N##-N###",
    ),
    *(
        "N ### ###",
        "N## ### ###",
        "N.###.###",
        "N.###.###.###",
        "N####.##",
        "N#.######",
    ),
    *(
        integer_part + "." + "#" * decimals
        for integer_part in ("#", "N#")
        for decimals in (9, 14, 15)
    ),
    *(
        "N######",
        "N########",
        "1#########",
        "1############",
        "20############",
        "N" + "#" * 17,
    ),
    *(
        "978-N-###-#####-#",
        "N## ## #### # ###",
        "N# N# N# N# N# N# N#",
        "N.# N#.# N.## N#.#",
    ),
    *(
        "N.#.#.#.#.#",
        "N#.#.N####.N##",
        "N.9##.O.O",
        "O.O.O.8##",
        "W-#######",
        "W##########",
    ),
    *(
        "X" * 40,
        "X" * 32,
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
        "XXa################bXX",
    ),
    *("XX:XX:XX:XX:XX:XX", "W::W", "W@2x.png", "W@N.#.#", "N# @ N.##"),
)
# These formats resemble PII and are negatives only when preceded by a non-PII context keyword.
CONTEXTUAL_NEGATIVE_TEMPLATES = (
    "################",
    "N.#.#.#",
    "N.N#.#.N#",
    "N##-#######",
    "N#########",
)
DELIMITER_PAIRS = (
    *[("", "")] * 8,
    *(("", suffix) for suffix in (".", ",", ";", "!", "?", "...", "**")),
    *(("(", ")"), ('"', '"'), ("<", ">"), ("| ", " |"), ("\n", "\n")),
)


def generate_synthetic_examples(
    docs_df: DataFrame,
    examples: int = DEFAULT_NUM_EXAMPLES,
    sample_limit: SampleLimit = CONTEXT_SAMPLE_LIMIT,
) -> DataFrame:
    """Generate about ``examples`` short texts with labelled ``spans`` for ``train_span_model``.

    Context words come from a sample of ``docs_df`` bounded by ``sample_limit``. Words that could
    themselves be PII are excluded. If ``docs_df`` is empty, values have no surrounding corpus text.
    """
    sample_df = draw_training_sample(
        docs_df.selectExpr("0 AS label", "text"), sample_limit
    ).rows.select("text")
    examples_per_text = ceil(examples / (sample_df.count() + 1))
    row_type = parse_arrow_struct(LABELLED_SCHEMA)

    def generate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"].to_pylist():
                generator = ExampleGenerator(text)
                rows = [generator.example() for _ in range(examples_per_text)]
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    empty_text_df = constant_table(docs_df.sparkSession, [{"text": ""}], "text string")
    num_partitions = docs_df.sparkSession.sparkContext.defaultParallelism
    return (
        sample_df.union(empty_text_df)
        .repartition(num_partitions, "text")
        .mapInArrow(generate_batches, LABELLED_SCHEMA)
    )


class ExampleGenerator:
    """Generates examples from the words of one text, seeded by that text for reproducibility."""

    def __init__(self, text: str):
        self._draw = random.Random(text)
        self._words = [
            word for word in text.split() if not re.search("[0-9@:]|^dot$", word)
        ]
        self._names = [
            word for word in self._words if word.isalpha() and len(word) < 20
        ] or ["kim"]

    def example(self) -> tuple[str, list[tuple[str, int, int]]]:
        """Return a short text containing one or two synthetic values, along with its PII spans."""
        rng, spans = self._draw, []
        insert_at = rng.randint(0, len(self._words))
        text = " ".join(self._words[max(insert_at - CONTEXT_WORDS, 0) : insert_at])
        for _ in range(1 + (rng.random() < 0.1)):
            kind = rng.choice(PII_KINDS) if rng.random() < 0.5 else "other"
            has_keyword = rng.random() < 0.4
            if has_keyword:
                keyword = rng.choice(CONTEXT_KEYWORDS[kind]) + rng.choice(
                    ["", ":", ".", " no.", " is", " at"]
                )
                text += " " + rng.choice([str.lower, str.capitalize, str.upper])(
                    keyword
                )
            opening, closing = rng.choice(DELIMITER_PAIRS)
            text = f"{text} ".lstrip() + opening
            value = self._value(kind, has_keyword)
            if kind != "other":
                spans.append((kind, len(text), len(text) + len(value)))
            elif rng.random() < 0.1:
                value += " " + rng.choice(UNITS)
            text += value + closing
        return (
            " ".join([text, *self._words[insert_at : insert_at + CONTEXT_WORDS]]),
            spans,
        )

    def _value(self, kind: str, has_keyword: bool) -> str:
        rng = self._draw
        if kind == "other":
            templates = NEGATIVE_TEMPLATES
            contextual_templates = CONTEXTUAL_NEGATIVE_TEMPLATES
        else:
            templates = PII_TEMPLATES[kind]
            contextual_templates = CONTEXTUAL_PII_TEMPLATES.get(kind)
        template = rng.choice(
            contextual_templates
            if has_keyword and contextual_templates and rng.random() < 0.4
            else templates
        )
        value = "".join(map(self._fill, template))
        if kind == "card" and rng.random() > TYPO_RATE:
            return next(
                filter(passes_luhn, (value[:-1] + digit for digit in string.digits))
            )
        return value

    def _fill(self, char: str) -> str:
        choices = {
            "#": string.digits,
            "N": string.digits[1:],
            "X": string.hexdigits[:16],
            "O": range(256),
            "W": self._names,
        }
        return str(self._draw.choice(choices[char])) if char in choices else char
