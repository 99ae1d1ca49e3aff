"""Sentence-based licence detection (German, Manabe and Inoue, 2010), using built-in Spark functions and no shuffle.

Each text is split into sentences. Candidate legal sentences are normalised and mapped to known sentence identifiers.
Rules are then applied in order, each matching and consuming a sequence of identifiers. A licence therefore matches
only if its required clauses all appear in order, with no unrelated clause between them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierforge.errors import ConfigError
from tierforge.functions.basic import let
from tierforge.llm.license_rules import (
    CATEGORIES,
    CUES,
    KEYWORDS,
    PREAMBLE,
    QUALIFIERS,
    RULES,
    SENTENCES,
    LicenseRule,
    SentencePattern,
)

UNKNOWN = "unknown"
_PROSE = "-"
# Split at terminal punctuation (except after an abbreviation), at a blank line, and before a line that starts a
# licence notice. Other line breaks are treated as line wrapping.
_SENTENCE_END = (
    r"[.!?](?=[\s\"')])(?<!\b(?i:inc|ltd|co|corp|v|ver|e\.g|i\.e|etc)\.)(?<!\b[A-Z]\.)|\n[ \t\r#*/;-]*+\n"
    r"|\n(?=[ \t#*/;-]*+(?:Copyright|Licen[cs]ed |Released|Permission|Redistribution|SPDX|This |All rights|Neither))"
)
_NORMALISATIONS = (
    ("©", " copyright "),
    ("licenc", "licens"),
    (r"\b([al]?gpl)[ -]?v?(?=\d)", "$1 v"),
    (r"\b(?:(?:version|ver|v)[^a-z0-9]*+|(?<!\.)(?=\d\.\d\b))(\d)", " v$1"),
    (r"(?<=\d)\+", " or later"),
    (r"\bv(\d)\b(?!\.\d)", "v$1.0"),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^a-z0-9.]+", " "),
)


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Sequence[SentencePattern] = SENTENCES,
    rules: Sequence[LicenseRule] = RULES,
) -> DataFrame:
    """Detect licences and return ``doc_id, licenses, category, sentence_ids, n_unknown`` for each input row.

    ``licenses`` is sorted and deduplicated. ``category`` is the most restrictive category among them. If no licence
    matches, it is ``unknown`` when the text has legal sentences and ``none`` otherwise. ``sentence_ids`` lists the legal
    sentences in order, and ``n_unknown`` counts the unrecognised ones. Texts are never truncated, and a null or empty
    text has no sentences. Ids are passed through unchanged, and duplicate rows are preserved.
    """
    known_ids = {pattern.identifier for pattern in sentence_patterns}
    if (
        missing_ids := {
            token.rstrip("?") for rule in rules for token in rule.sequence.split()
        }
        - known_ids
    ):
        raise ConfigError(
            [
                f"a rule names the unknown sentence {name}"
                for name in sorted(missing_ids)
            ]
        )

    def build_result(sentence_ids: Column, matched_rules: Column) -> Column:
        legal_ids = F.array_remove(sentence_ids, _PROSE)
        category = F.get(
            F.lit(list(CATEGORIES)), F.array_max(matched_rules["strictness"])
        )
        return F.struct(
            F.array_sort(F.array_distinct(matched_rules["license"])).alias("licenses"),
            F.coalesce(
                category, F.when(F.size(legal_ids) > 0, UNKNOWN).otherwise("none")
            ).alias("category"),
            legal_ids.alias("sentence_ids"),
            (F.size(legal_ids) - F.size(F.array_remove(legal_ids, UNKNOWN))).alias(
                "n_unknown"
            ),
        )

    sentence_ids = classify_sentences(F.col("text"), sentence_patterns)
    result = let(
        sentence_ids,
        lambda ids: let(
            _apply_rules(ids, rules), lambda matches: build_result(ids, matches)
        ),
    )
    return docs.select("doc_id", F.inline(F.array(result)))


def classify_sentences(
    text: Column, sentence_patterns: Sequence[SentencePattern] = SENTENCES
) -> Column:
    """Map a text to sentence identifiers, using ``-`` for prose and ``unknown`` for unmatched legal sentences.

    A sentence that matches several patterns yields all their identifiers, in pattern order. A text rejected by the
    keyword prefilter yields an empty array. The prefilter only covers the built-in patterns, so it is skipped when
    custom patterns are supplied.
    """
    is_built_in = set(sentence_patterns) <= set(SENTENCES)

    def passes_prefilter(fragment: Column) -> Column:
        return (
            fragment.rlike(f"(?i){KEYWORDS}|{CUES}")
            if is_built_in
            else fragment.isNotNull()
        )

    def match_patterns(normalised: Column) -> Column:
        return F.array_compact(
            F.array(
                *(
                    F.when(normalised.rlike(pattern), name)
                    for name, pattern in sentence_patterns
                )
            )
        )

    def classify_sentence(sentence: Column) -> Column:
        # Ignore clause numbers and stray punctuation so they do not break a sequence of clauses.
        prose = F.when(sentence.rlike(r"\p{L}{4}"), F.lit([_PROSE])).otherwise(
            F.array()
        )

        def resolve_ids(matched_ids: Column) -> Column:
            is_legal = F.exists(
                matched_ids, lambda name: ~name.isin(*QUALIFIERS)
            ) | _has_legal_keywords(sentence)
            return (
                F.when(~is_legal, prose)
                .when(F.size(matched_ids) > 0, matched_ids)
                .otherwise(F.lit([UNKNOWN]))
            )

        return F.when(
            passes_prefilter(sentence),
            let(let(normalise(sentence), match_patterns), resolve_ids),
        ).otherwise(prose)

    sentence_ids = F.flatten(
        F.transform(F.split(text, _SENTENCE_END), classify_sentence)
    )
    return F.when(passes_prefilter(text), sentence_ids).otherwise(F.array())


def normalise(sentence: Column) -> Column:
    """Normalise a sentence to the form expected by the patterns in ``license_rules``."""
    sentence = F.lower(sentence)
    for pattern, replacement in _NORMALISATIONS:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _has_legal_keywords(text: Column) -> Column:
    return text.rlike(f"(?i){KEYWORDS}")


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules as structs. Identifiers consumed by one rule are unavailable to later rules."""
    rule_structs = F.array(
        *(
            F.struct(
                F.lit(rule.license).alias("license"),
                F.lit(CATEGORIES.index(rule.category)).alias("strictness"),
                F.lit(
                    f"<{next(token for token in rule.sequence.split() if not token.endswith('?'))}>"
                ).alias("needs"),
                F.lit(_build_sequence_pattern(f"{PREAMBLE} {rule.sequence}")).alias(
                    "pattern"
                ),
            )
            for rule in rules
        )
    )

    def build_state(remaining: Column, matched_rules: Column) -> Column:
        return F.struct(remaining.alias("rest"), matched_rules.alias("matched"))

    def apply_rule(acc: Column, rule: Column) -> Column:
        is_match = F.contains(acc["rest"], rule["needs"]) & F.regexp_like(
            acc["rest"], rule["pattern"]
        )
        remaining = F.regexp_replace(acc["rest"], rule["pattern"], F.lit(f"<{_PROSE}>"))
        return F.when(
            is_match, build_state(remaining, F.array_append(acc["matched"], rule))
        ).otherwise(acc)

    sequence = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    empty_matches = F.array().cast(
        "array<struct<license: string, strictness: int, needs: string, pattern: string>>"
    )
    return F.aggregate(rule_structs, build_state(sequence, empty_matches), apply_rule)[
        "matched"
    ]


def _build_sequence_pattern(sequence: str) -> str:
    tokens = (token.partition("?") for token in sequence.split())
    return "".join(f"(?:<{re.escape(name)}>){optional}" for name, optional, _ in tokens)
