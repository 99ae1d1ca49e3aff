"""Wrapper induction: infer union-free regular expressions over token streams by alignment (Crescenzi et al., 2001).

A wrapper is initialised from one page. Each further page is aligned with it, generalising it at every mismatch:

- text that differs between pages becomes a slot;
- an element present on only one side becomes optional;
- a recurring element creates a repeated group of everything since its previous occurrence.

Labels are unique among siblings, so alignment never backtracks and wrapper size scales with a site's templates rather
than its page count. Two wrappers can be merged by the same alignment, so tasks can infer partial wrappers in parallel.
"""

import json
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from tierforge.llm.markup import TEXT, Token

# Distinct contexts a term must appear in to count as part of the template rather than of one heavily duplicated article.
MIN_CONTEXTS = 3
_VARIES = -1


@dataclass
class Term:
    """An element or text node in the wrapper expression, with its observed statistics.

    Consecutive terms with ``joined`` set form one group with the preceding term. ``content`` holds the text's checksum
    as long as all occurrences are identical. ``contexts`` lists the parent elements the term has appeared in, each
    identified by the checksum of its longest text, and becomes None once ``MIN_CONTEXTS`` distinct ones have been seen.
    """

    label: str = ""
    optional: bool = False
    repeated: bool = False
    joined: bool = False
    seen: int = 0
    chars: int = 0
    linked: int = 0
    content: int | None = None
    contexts: list[int] | None = field(default_factory=list)
    body: list["Term"] = field(default_factory=list)

    @property
    def is_slot(self) -> bool:
        return self.content == _VARIES

    @property
    def is_widespread(self) -> bool:
        return self.contexts is None

    def absorb(self, tokens: Sequence[Token]) -> tuple[int, int]:
        """Generalise this element so that it also matches the child ``tokens``.

        Returns the length and checksum of their longest text, which duplicates of an article share even if ads differ.
        """
        terms = self._align([token.label for token in tokens])
        longest = (0, 0)
        for token, term in zip(tokens, terms, strict=True):
            if token.label == TEXT:
                checksum = zlib.crc32(token.text.encode())
                term._count(1, len(token.text), token.linked, checksum)
                longest = max(longest, (len(token.text), checksum))
            else:
                longest = max(longest, term.absorb(token.children))
        for term in terms:
            term._meet([longest[1]])
        self.seen += 1
        return longest

    def merge(self, other: "Term") -> None:
        """Generalise this term to match everything ``other`` matches, and combine their statistics."""
        labels = [
            term.label
            for group in other.groups()
            for term in group * (2 if len(group) > 1 else 1)
        ]
        terms_by_label = {term.label: term for term in self._align(labels)}
        for other_term in other.body:
            terms_by_label[other_term.label].merge(other_term)
        self.optional, self.repeated = (
            self.optional or other.optional,
            self.repeated or other.repeated,
        )
        self._count(other.seen, other.chars, other.linked, other.content)
        self._meet(other.contexts)

    def matches(self, tokens: Sequence[Token]) -> bool:
        """Return whether the structure of the child ``tokens`` matches this element's expression."""
        index_by_label = {term.label: index for index, term in enumerate(self.body)}
        current = -1
        for token in tokens:
            target = index_by_label.get(token.label)
            if (
                target is None
                or not self._may_step(current, target)
                or not self.body[target].matches(token.children)
            ):
                return False
            current = target
        return self._may_step(current, len(self.body))

    def groups(self) -> list[list["Term"]]:
        groups = []
        for term in self.body:
            if not term.joined:
                groups.append([])
            groups[-1].append(term)
        return groups

    def walk(self) -> Iterator["Term"]:
        yield self
        for term in self.body:
            yield from term.walk()

    def expression(self) -> str:
        """The expression in writing, such as ``<h1>#slot</h1>(<h2>#slot</h2><p>#slot</p>+)+<p>#fixed</p>?``."""
        groups = (
            ("".join(term.expression() for term in group), len(group))
            for group in self.groups()
        )
        inner = "".join(f"({text})+" if size > 1 else text for text, size in groups)
        text = "#slot" if self.is_slot else "#fixed"
        rendered = (
            text if self.label == TEXT else f"<{self.label}>{inner}</{self.label}>"
        )
        return (
            rendered + ("", "?", "+", "*")[self.optional + 2 * self.repeated]
            if self.label
            else inner
        )

    def to_json(self) -> str:
        return json.dumps(
            self, default=lambda term: list(vars(term).values()), separators=(",", ":")
        )

    @classmethod
    def from_json(cls, text: str) -> "Term":
        def build_term(fields: list) -> "Term":
            return cls(*fields[:-1], [build_term(child) for child in fields[-1]])

        return build_term(json.loads(text))

    def _count(self, seen: int, chars: int, linked: int, checksum: int | None) -> None:
        self.content = (
            checksum if not self.seen or checksum == self.content else _VARIES
        )
        self.seen, self.chars, self.linked = (
            self.seen + seen,
            self.chars + chars,
            self.linked + linked,
        )

    def _meet(self, contexts: list[int] | None) -> None:
        if not self.is_widespread:
            merged_contexts = sorted({*self.contexts, *(contexts or ())})
            self.contexts = (
                None
                if contexts is None or len(merged_contexts) >= MIN_CONTEXTS
                else merged_contexts
            )

    def _align(self, labels: Sequence[str]) -> list["Term"]:
        """Align the body with ``labels``, generalising it at each mismatch, and return the term for each label."""
        known_labels, current, aligned_terms, is_first_pass = (
            [term.label for term in self.body],
            -1,
            [],
            not self.seen,
        )
        for label in labels:
            if label not in known_labels:
                in_group = (
                    current + 1 < len(self.body) and self.body[current + 1].joined
                )
                self.body.insert(
                    current + 1,
                    Term(label, optional=not is_first_pass, joined=in_group),
                )
                known_labels.insert(current + 1, label)
            target = known_labels.index(label)
            if target == current:
                self.body[target].repeated = True
            elif target != current + 1:
                is_first_pass = False
                if not all(term.joined for term in self.body[target + 1 : current + 1]):
                    self._join(target, current)
                for term in self._skipped(current, target):
                    term.optional = True
            aligned_terms.append(self.body[current := target])
        for term in self.body[current + 1 :]:
            term.optional = True
        return aligned_terms

    def _join(self, first: int, last: int) -> None:
        """Merge the terms from ``first`` to ``last`` (inclusive) into one group.

        An existing subgroup could repeat on its own, so the merged group's terms outside it become optional.
        """
        existing_groups = {self._group_of(index) for index in range(first, last + 1)}
        for term in self.body[first + 1 : last + 1]:
            term.joined = True
        start, end = self._group_of(first)
        for inner_start, inner_end in existing_groups:
            if inner_end - inner_start > 1:
                for term in self.body[start:inner_start] + self.body[inner_end:end]:
                    term.optional = True

    def _may_step(self, current: int, target: int) -> bool:
        if target == current + 1 or target == current and self.body[current].repeated:
            return True
        if (
            target <= current
            and not self._group_of(current)[0] <= target < self._group_of(current)[1]
        ):
            return False
        is_ungrouped_repeat = target == current and self._group_of(current) == (
            current,
            current + 1,
        )
        return not is_ungrouped_repeat and all(
            term.optional for term in self._skipped(current, target)
        )

    def _skipped(self, current: int, target: int) -> list["Term"]:
        """Return the terms skipped from ``current`` to ``target``, moving forwards or wrapping around their group."""
        if target > current:
            return self.body[current + 1 : target]
        start, end = self._group_of(current)
        return self.body[current + 1 : end] + self.body[start:target]

    def _group_of(self, index: int) -> tuple[int, int]:
        start, end = index, index + 1
        while self.body[start].joined:
            start -= 1
        while end < len(self.body) and self.body[end].joined:
            end += 1
        return start, end
