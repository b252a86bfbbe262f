"""Finding licence notices with a positional index of their rarest words.

One pass counts in how many documents each word of the templates occurs. The
rarer half of every template's words goes into an index, each with its offset in
the template. In a second pass a document looks up those words; every posting
votes for the place where its template would start, and places on which postings
agree are verified against the template's key phrases.

Only built-in expressions are used. The second pass works within each row, so no
text is shuffled and no document, copy or source can be a hot key.
"""

import json
import math
import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    concat,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    lower,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from chalkline.functions.columns import bind_once
from chalkline.llm.frames import text_or_empty, with_struct_fields
from chalkline.llm.license_templates import TEMPLATES, Template
from chalkline.llm.words import ALPHANUMERIC

# Java looks single characters up in a table, which is ten times as fast as testing a negated list of ranges.
_SEPARATOR_PATTERN = "[{}]+".format(
    "".join(
        f"\\x{code:02x}" for code in range(128) if not re.match(ALPHANUMERIC, chr(code))
    )
)
# A notice with key phrases may have gained or lost this many words.
_SLACK_WORDS = 3
_MIN_POSTING_VOTES = 2
_INDEX_SCHEMA = "map<string, array<struct<template_no: int, offset: int>>>"
_TEMPLATES_SCHEMA = (
    "array<struct<label: string, text: string, n_words: int, slack: int, n_votes: int, "
    "key_phrases: array<string>, weights: array<struct<word: string, share: double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    *,
    min_score: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Add ``n_words`` and ``license_matches``, the templates found in each text in the order of their places.

    Words are runs of digits, letters and non-ASCII characters, in lower case.
    A match has the ``word`` at which it starts (from 0), the template's ``label``
    and text (``template``), and a ``score``: the share of the template's words that
    stand there, weighted by inverse document frequency. It is at least
    ``min_score``, and 1 for a template that is found word for word.

    Every row is scanned by itself, repeated ones too. A null or empty text has no
    words and no matches. Other columns are kept, unless they have those two names.
    An empty table gives an empty one.
    """
    if not templates or not all(_tokenize(template.text) for template in templates):
        raise ValueError("there must be templates, and each must have a word")
    words = array_remove(split(lower(text_or_empty(text)), _SEPARATOR_PATTERN), "")
    vocabulary = sorted(
        {word for template in templates for word in _tokenize(template.text)}
    )
    index, entries = _build_index(
        templates, _inverse_document_frequencies(docs, words, vocabulary)
    )
    table = _typed_literal(entries, _TEMPLATES_SCHEMA)

    def describe(words: Column) -> Column:
        matches = transform(
            _find_candidate_matches(words, index, table),
            lambda place: _verify_match(words, place, table),
        )
        accepted = sort_array(
            F.filter(matches, lambda match: match["score"] >= min_score)
        )
        return struct(
            size(words).cast("long").alias("n_words"), accepted.alias("license_matches")
        )

    return with_struct_fields(docs, bind_once(words, describe))


def _tokenize(text: str) -> list[str]:
    return re.findall(f"{ALPHANUMERIC}+", text.lower())


def _typed_literal(value: object, data_type: str) -> Column:
    return from_json(lit(json.dumps(value)), data_type)


def _inverse_document_frequencies(
    docs: DataFrame, words: Column, vocabulary: list[str]
) -> dict[str, float]:
    """Collects one count for each word of the templates. Every document also counts once for the empty word."""
    present = array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))
    counts = dict(
        docs.select(explode(array_append(present, "")).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_index(
    templates: Sequence[Template], idf: dict[str, float]
) -> tuple[dict[str, list[dict]], list[dict]]:
    """The postings of the rare words, and what it takes to verify each template."""
    index, entries = defaultdict(list), []
    for template_no, template in enumerate(templates):
        words = _tokenize(template.text)
        rare_offsets = sorted(
            range(len(words)), key=lambda offset: -idf[words[offset]]
        )[: math.ceil(len(words) / 2)]
        for offset in rare_offsets:
            index[words[offset]].append({"template_no": template_no, "offset": offset})
        distinct = sorted(set(words))
        total = sum(idf[word] for word in distinct)
        key_phrases = template.key_phrases or (template.text,)
        entries.append(
            {
                "label": template.label,
                "text": template.text,
                "n_words": len(words),
                "slack": _SLACK_WORDS if template.key_phrases else 0,
                "n_votes": min(_MIN_POSTING_VOTES, len(rare_offsets)),
                "key_phrases": [
                    f" {' '.join(_tokenize(phrase))} " for phrase in key_phrases
                ],
                "weights": [
                    {"word": word, "share": idf[word] / total} for word in distinct
                ],
            }
        )
    return index, entries


def _find_candidate_matches(
    words: Column, index: dict[str, list[dict]], table: Column
) -> Column:
    """The ``(template_no, start)`` for which enough postings vote."""
    postings = _typed_literal(index, _INDEX_SCHEMA)
    rare_places = array_compact(
        transform(words, lambda word, place: when(word.isin(list(index)), place))
    )

    def votes_of(place: Column) -> Column:
        return transform(
            postings[words[place]],
            lambda posting: struct(
                posting["template_no"].alias("template_no"),
                (place - posting["offset"]).alias("start"),
            ),
        )

    def agreed(votes: Column) -> Column:
        def opens_long_run(vote: Column, at: Column) -> Column:
            n_votes = table[vote["template_no"]]["n_votes"]
            return ~vote.eqNullSafe(get(votes, at - 1)) & vote.eqNullSafe(
                get(votes, at + n_votes - 1)
            )

        return F.filter(votes, opens_long_run)

    return bind_once(sort_array(flatten(transform(rare_places, votes_of))), agreed)


def _verify_match(words: Column, place: Column, table: Column) -> Column:
    """The match at ``place``, or null if a key phrase is missing there."""
    template = table[place["template_no"]]
    first = greatest(place["start"] - template["slack"], lit(0))
    end = place["start"] + template["n_words"] + template["slack"]

    def match(region: Column) -> Column:
        spelled = concat(lit(" "), array_join(region, " "), lit(" "))
        present = F.filter(
            template["weights"], lambda weight: array_contains(region, weight["word"])
        )
        score = aggregate(
            present, lit(0.0), lambda total, weight: total + weight["share"]
        )
        return when(
            forall(template["key_phrases"], lambda phrase: spelled.contains(phrase)),
            struct(
                greatest(place["start"], lit(0)).cast("long").alias("word"),
                template["label"].alias("label"),
                template["text"].alias("template"),
                F.round(score, 6).alias("score"),
            ),
        )

    return bind_once(F.slice(words, first + 1, end - first), match)
