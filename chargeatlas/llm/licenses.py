"""Detection of licence notices and SPDX tags, using a single Aho-Corasick pass per text.

Phrases are matched on whole words: runs of ASCII letters, digits and non-ASCII characters, with
A-Z lower-cased. Matching therefore ignores ASCII case, punctuation and line breaks.
"""

import re
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import ahocorasick
from pyspark.sql import DataFrame

from chargeatlas.llm.batches import apply_text_udf
from chargeatlas.llm.license_expressions import (
    FAMILIES,
    TERMS,
    UNKNOWN,
    evaluate,
    to_postfix,
)

# Maps licence names and standard notice phrases to their family labels.
NOTICES = {
    "mit license": "mit",
    "mit licence": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "apache licence": "apache",
    "apache org licenses": "apache",
    "general public license": "gpl",
    "general public licence": "gpl",
    "gnu gpl": "gpl",
    "lesser general public license": "lgpl",
    "library general public license": "lgpl",
    "affero general public license": "agpl",
    "gnu free documentation license": "gfdl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "free and unencumbered software released into the public domain": "unlicense",
    "cc0 1 0": "cc0",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "all rights reserved": "proprietary",
}
_TAG = "spdx license identifier"
_AFTER_TAG = re.compile(r"""["']?[ \t]*:?[ \t]*["']?""")

# Confidence score for each type of evidence. A text gets the highest score that applies.
_TAG_SCORE = 1.0
_NOTICE_SCORE = 0.8
_MALFORMED_TAG_SCORE = 0.5

# Translation table that lower-cases A-Z and maps non-alphanumeric ASCII bytes to spaces.
_WORD_BYTES = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
).lower()


class Mention(NamedTuple):
    """A matched phrase, where ``word`` is the zero-based index of its first word in the text."""

    word: int
    phrase: str
    label: str | None


def _build_automaton(notices: Mapping[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _TAG: None}.items():
        pattern = b" ".join(phrase.encode().translate(_WORD_BYTES).split()).decode(
            "latin-1"
        )
        automaton.add_word(f" {pattern} ", (pattern.count(" ") + 1, phrase, label))
    automaton.make_automaton()
    return automaton


def _find_mentions(
    automaton: ahocorasick.Automaton, words: list[bytes]
) -> Iterator[Mention]:
    padded_text = b" ".join([b"", *words, b""]).decode("latin-1")
    position = word_count = 0
    for end, (length, phrase, label) in automaton.iter(padded_text):
        word_count += padded_text.count(" ", position, end)
        position = end
        yield Mention(word_count - length, phrase, label)


def _parse_spdx_tags(data: bytes, tags: list[Mention]) -> list[list[str] | None]:
    """Parse the SPDX expression that follows each tag in the original text."""
    word_ends = [
        word.end() for word in re.finditer(rb"[^ ]+", data.translate(_WORD_BYTES))
    ]
    text = data.decode("latin-1")
    tag_ends = (word_ends[tag.word + _TAG.count(" ")] for tag in tags)
    return [to_postfix(text, _AFTER_TAG.match(text, end).end()) for end in tag_ends]


def _outermost_labels(notices: list[Mention]) -> set[str]:
    """Return the labels of the notices that are not contained in a longer match."""
    labels, max_end = set(), -1
    for start, phrase, label in sorted(notices, key=lambda m: (m.word, -len(m.phrase))):
        if start + phrase.count(" ") > max_end:
            labels.add(label)
            max_end = start + phrase.count(" ")
    return labels


def _scan(text: str, automaton: ahocorasick.Automaton) -> tuple:
    data = text.encode()
    words = data.translate(_WORD_BYTES).split()
    mentions = sorted(_find_mentions(automaton, words))
    notices = [mention for mention in mentions if mention.label]
    tags = [mention for mention in mentions if not mention.label]

    expressions = _parse_spdx_tags(data, tags) if tags else []
    results = [
        evaluate(postfix) if postfix else (UNKNOWN, {UNKNOWN})
        for postfix in expressions
    ]
    tag_labels = {family for _, families in results for family in families}
    notice_labels = _outermost_labels(notices)
    terms = {tag_terms for tag_terms, _ in results}
    terms.update(FAMILIES.get(label, UNKNOWN) for label in notice_labels - tag_labels)
    if terms - {"proprietary", UNKNOWN}:
        terms.discard("proprietary")

    tag_scores = [
        _TAG_SCORE if postfix else _MALFORMED_TAG_SCORE for postfix in expressions
    ]
    score = max([_NOTICE_SCORE if notices else 0.0, *tag_scores])
    labels = sorted(tag_labels | notice_labels)
    return (
        len(words),
        mentions,
        labels,
        max(terms, key=TERMS.index, default=None),
        score,
    )


def scan_licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Scan each document's full text for licence notices and SPDX tags.

    Returns ``doc_id``, ``n_words`` and:

    - ``mentions``: every notice and tag match in order, including overlapping matches.
    - ``labels``: the sorted families of the SPDX expressions and of the notices that are not
      contained in a longer match.
    - ``terms``: the most restrictive terms that apply. A tag overrides notices for the families
      it references, and any licence grant overrides "all rights reserved".
    - ``score``: the confidence that the text declares its licensing, from 0 (no mentions) to 1
      (a well-formed tag).

    Null and empty texts have no words or mentions, and null terms. Malformed expressions are
    labelled unknown. Duplicate rows are preserved, other columns are ignored, and empty input
    yields empty output. No shuffle is required.
    """
    automaton = _build_automaton(notices)
    scan_result = apply_text_udf(
        lambda text: _scan(text, automaton),
        "n_words long, mentions array<struct<word long, phrase string, label string>>, "
        "labels array<string>, terms string, score double",
        "text",
    )
    return docs.select("doc_id", scan_result.alias("found")).select("doc_id", "found.*")
