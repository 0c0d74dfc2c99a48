"""Generate weakly supervised span labels for an unlabelled corpus.

Corpus excerpts are labelled by the rules. Each is also augmented with a synthetic value: either PII, often in a
format that the rules miss, or a non-PII negative example. This lets the tagger generalise beyond the rules.
"""

from __future__ import annotations

import math
import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, length, lit, pmod, xxhash64

from ticketlens.llm.pii.rules import SPANS_TYPE, Span, find_candidate_spans
from ticketlens.llm.support.tables import materialize
from ticketlens.llm.support.texts import Texts, map_texts

# Value templates by kind, with None for non-PII values. Placeholders: # is a digit, X a hexadecimal digit, O an
# octet (0-255), W a word and T a top-level domain.
PII_TEMPLATES = {
    "email": (
        "W@W.T",
        "W.W@W.T",
        "W.##@W#.W.T",
        "W_W##@W-W.T",
        "W [at] W [dot] T",
        "W.W[at]W[dot]T",
        "W (at) W (dot) T",
        "W.W(at)W.T",
        "W @ W.T",
    ),
    "ip": (
        "O.O.O.O",
        "O.O.O.O",
        "O[.]O[.]O[.]O",
        "XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX:XXXX",
        "2001:db8::XXXX:XXX:XXXX",
    ),
    "card": (
        "################",
        "#### #### #### ####",
        "####-####-####-####",
        "####.####.####.####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+## ## #### ####",
        "+#-###-###-####",
        "+###########",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
    ),
    None: (
        "#",
        "##",
        "###",
        "####",
        "#####",
        "#######",
        "#########",
        "#.#",
        "#.##.#",
        "#.######",
        "$#,###.##",
        "###,###,###",
        "##%",
        "## ## ##",
        "####-##-##",
        "##/##/####",
        "##.##.####",
        "####-####",
        "##:##:##",
        "(####)",
        "+##",
        "W##",
        "@W",
        "[W]",
        "(W)",
        "W.W",
        "www.W.T",
        "https://W.T/W/####",
        'W = "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX"',
        "XXXXXXXXXXXXXXXXXXXXXXXXXXXXXXXX",
        "XXXXXXXX-XXXX-XXXX-XXXX-XXXXXXXXXXXX",
    ),
}
_TOP_LEVEL_DOMAINS = ("com", "org", "net", "edu", "io", "de", "fr", "es", "co.uk")
# Delimiters placed before and after a value, weighted towards a space.
_OPENINGS = (*" " * 5, "\n", ": ", " (")
_CLOSINGS = (*" " * 5, "\n", ". ", ", ", ") ", "!! ")
_EXCERPT_WORDS = 30
_WORD_PATTERN = re.compile(r"\S{1,80}\s{0,3}")
_EXAMPLE_TYPE = pa.struct(
    {
        "text": pa.string(),
        "spans": pa.list_(
            pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
        ),
    }
)


def generate_labelled_excerpts(
    docs: DataFrame, max_texts: int = 4_000, examples: int = 12_000, seed: int = 0
) -> DataFrame:
    """Generate about ``examples`` rows of ``(text, spans)`` from up to ``max_texts`` distinct texts sampled by hash.

    The result is empty if the corpus contains no text.
    """
    text_hash = xxhash64(lit(seed), "text")
    candidates = docs.select("text").filter(
        (length("text") > 0) & (pmod(text_hash, max(docs.count(), 1)) < 2 * max_texts)
    )
    sample = materialize(candidates.distinct().orderBy(text_hash).limit(max_texts))
    examples_per_text = math.ceil(examples / max(sample.count(), 1))

    def generate_batch(texts: Texts) -> pa.Array:
        return pa.array(
            [
                _generate_examples(text, examples_per_text, seed)
                for text in texts.strings
            ],
            pa.list_(_EXAMPLE_TYPE),
        )

    examples_col = map_texts(
        "text", generate_batch, f"array<struct<text: string, spans: {SPANS_TYPE}>>"
    )
    # Materialize the excerpts, or downstream tasks would generate them and each need a second Python worker.
    return materialize(
        sample.select(examples_col.alias("examples")).select(inline("examples"))
    )


def _generate_examples(
    text: str, count: int, seed: int
) -> list[tuple[str, list[Span]]]:
    rng = random.Random(f"{seed}{text}")
    words = _WORD_PATTERN.findall(text)
    examples = []
    for _ in range(count):
        insert_at = rng.randint(0, len(words))
        prefix = "".join(
            words[max(insert_at - _EXCERPT_WORDS, 0) : insert_at]
        ).rstrip() + rng.choice(_OPENINGS)
        suffix = rng.choice(_CLOSINGS) + "".join(
            words[insert_at : insert_at + _EXCERPT_WORDS]
        )
        kind = rng.choice([*PII_TEMPLATES, None, None])
        value = "".join(
            _fill_placeholder(placeholder, words, rng)
            for placeholder in rng.choice(PII_TEMPLATES[kind])
        )
        start, end = len(prefix), len(prefix + value)
        spans = [
            *find_candidate_spans(prefix),
            *(Span(k, s + end, e + end) for k, s, e in find_candidate_spans(suffix)),
        ]
        examples.append(
            (
                prefix + value + suffix,
                [*spans, Span(kind, start, end)] if kind else spans,
            )
        )
    return examples


def _fill_placeholder(placeholder: str, words: list[str], rng: random.Random) -> str:
    match placeholder:
        case "#":
            return rng.choice(string.digits)
        case "X":
            return rng.choice(string.hexdigits[:16])
        case "O":
            return str(rng.randrange(rng.choice((10, 256, 256))))
        case "T":
            return rng.choice(_TOP_LEVEL_DOMAINS)
        case "W":
            word = rng.choice(words).strip() if words and rng.random() < 0.5 else ""
            synthetic_word = "".join(
                rng.choices(string.ascii_lowercase, k=rng.randint(2, 9))
            )
            return word if word.isalpha() and len(word) <= 12 else synthetic_word
    return placeholder
