"""Find the literals that a text assigns to sensitive names, for use inside tasks.

One lexer serves the common ways of giving a name its value:

- operators, as in source code, shell, INI, YAML and JSON, also chained or unpacking a tuple;
- ``<name>value``, ``#define name value``, ``ENV name value`` and ``--name value``;
- calls such as ``set("name", value)``, and a ``name`` or ``key`` entry followed by a ``value``;
- the password in a URL.

A value is a literal, an earlier name, or several of them, joined or as fallbacks. Scopes and
control flow are not followed. All steps take time in proportion to the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

# How strongly a word of a name, or two words joined, says that it holds a secret.
_SENSITIVE_WORD_SCORES = {
    **dict.fromkeys(
        "apikey credential credentials passphrase passwd password".split(), 1.0
    ),
    **dict.fromkeys(
        "accesskey encryptionkey privatekey pwd secret signingkey".split(), 1.0
    ),
    **dict.fromkeys("auth authorization bearer pass token".split(), 0.8),
    **dict.fromkeys("key salt".split(), 0.55),
}
# Last words of names that describe a secret rather than hold one.
_DESCRIPTIVE_WORDS = frozenset(
    """count dir endpoint env error expiry field file format header hint id label length message
    method name path pattern policy prompt size timeout type uri url""".split()
)
_PLACEHOLDER = re.compile(
    r"(?:true|false|none|null|undefined|required|optional|string|password|secret|change_?me|todo)$"
    r"|(?:your|example|dummy|sample)[-_ ]|x{4}|[*<\[{%]|\$\{|\w+://[^@]*$",
    re.IGNORECASE,
)

# A call's argument or an option may just be followed by another, so its value counts for less.
_ADJACENT_CONFIDENCE = 0.8

# Every assignment contains one of these.
_ASSIGNMENT_MARKERS = ("=", ":", "<", "(", "--", "#define", "ENV", "setenv")
_NAME = r"[A-Za-z_][\w.-]*+"
_TARGET = re.compile(
    rf"""^[ \t]*+ (?P<unpacked> {_NAME} (?:,[ \t]*+{_NAME})++ ) [ \t]++ :?= [ \t]++
    | (?<![\w.-]) -?+-?+ (?P<name>{_NAME}) (?: \[\d*+\] | ["']?\]? ) [ \t]*+
        (?: (?: :[ \t]*+ (?P<type>[\w.&\[\]<>|]++) | string | \[\]byte ) [ \t]++ (?==) )?
        (?P<operator> := | => | \+= | <-(?!-) | =(?!=) | :(?!//|:) ) [ \t]*+
        (?P<aliases> (?: {_NAME} [ \t]++ = [ \t]++ | &{_NAME} [ \t]++ )*+ )
    | <(?P<tag>[A-Za-z_][\w.:-]*+)> [ \t]*+
    | (?<!\S) (?: (?:\#define|ENV|setenv) [ \t]++ | -- ) (?P<option>{_NAME}) [ \t]++ (?![-=:])
    | (?<=\w\() \s*+ ["'] (?P<argument>{_NAME}) ["'] [ \t]*+ , \s*+ (?:default=)?+ (?!\w++=)""",
    re.VERBOSE | re.ASCII | re.MULTILINE,
)
_OPERAND = re.compile(
    r""" "? \$\{ [\w.]++ :[-=]?+ (?![?+]) (?P<default>[^{}\n]*+) \} "?
    | [rbuf@]{0,2} (?: "{3}(?P<long>[\s\S]*?)"{3} | '{3}(?P<long_single>[\s\S]*?)'{3}
        | "(?P<double>(?:[^"\\\n]|\\.)*+)" | '(?P<single>(?:[^'\\\n]|\\.)*+)'
        | `(?P<ticked>[^`\n]*+)` )
    | (?P<bare> (?: \$\{[\w.]++\} | (?!&\w+=)[^\s"'`,;(){}\[\]<>] )++ ) (?P<call>[(\[])?""",
    re.VERBOSE,
)
_BLOCK_SCALAR = re.compile(
    r"[|>][+-]?\r?\n([ \t]++)(?P<block>[^\r\n]++(?:\r?\n\1[^\r\n]++)*+)"
)
_URL_PASSWORD = re.compile(r"""://[^\s:/@"']*+:(?P<password>[^\s/@"']++)@""")
# What may stand before a value: a bracket, a conversion, a line break or an HTTP scheme.
_OPENING = re.compile(
    r"""(?: (?: (?:new[ ]|\[\])? (?:\w++(?:\.|::))*+
            (?:\w*decode|atob|bytes?|from|fromhex|SecretStr|String) )? \(\s*+
    | \\\n\s*+ | (?:(?<=":)|(?<==)) \s++ (?=["']) | (?:Basic|Bearer) [ \t]++ )?""",
    re.VERBOSE,
)
_ARGUMENTS = re.compile(r"[^()\[\]\n]*+[)\]]")
_JOINER = re.compile(
    r"""\s*+(?:\+|\|\||\?\?)\s*+|[ \t]++(?:\.|or)[ \t]++|(?<=["'])[ \t]++(?=["'])"""
)
_COMMA = re.compile(r"[ \t]*+,[ \t]*+")
_INTERPOLATED = re.compile(r"\$?\{([\w.]++)\}|\$(\w++)")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_IDENTIFIER = re.compile(r"\$?[^\W\d]++(?:[.-][^\W\d]++)*+[.!?:]*+")


@dataclass(eq=False)
class Assignment:
    """A name, with the spans of the literals and the earlier assignments that make up its value.

    ``length`` and ``bits`` add up the characters and the information of all those parts.
    ``certainty`` says how surely the syntax gives the name that value.
    """

    name: str
    certainty: float = 1.0
    literals: list[tuple[int, int]] = field(default_factory=list)
    sources: list[Assignment] = field(default_factory=list, repr=False)
    length: float = 0.0
    bits: float = 0.0
    score: float = 0.0

    def take_in(self, source: Assignment) -> None:
        self.sources.append(source)
        self.length += source.length
        self.bits += source.bits


def score_literals(text: str) -> Iterator[tuple[int, int, float]]:
    """Start, end and score, above 0 and up to 1, of each literal that reaches a sensitive name.

    An assignment scores by its name and by how hard its whole value is to guess. It hands that
    score back to the assignments from which the value was built.
    """
    for assignment in reversed(parse_assignments(text)):
        own = (
            assignment.certainty
            * score_name_sensitivity(assignment.name)
            * min(1.0, assignment.bits / 32)
        )
        assignment.score = max(assignment.score, own if assignment.length >= 6 else 0.0)
        if assignment.score:
            for source in assignment.sources:
                source.score = max(source.score, assignment.score)
            yield from (
                (start, end, assignment.score) for start, end in assignment.literals
            )


def parse_assignments(text: str) -> list[Assignment]:
    """A text's assignments, each after its sources.

    Those inside quotes count too, as in connection strings.
    """
    return (
        _AssignmentParser(text).read()
        if any(mark in text for mark in _ASSIGNMENT_MARKERS)
        else []
    )


def score_name_sensitivity(name: str) -> float:
    """From 0 to 1, how surely a name such as ``dbPassword`` or ``API_KEY`` holds a secret."""
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if not words or words[-1] in _DESCRIPTIVE_WORDS or "public" in words:
        return 0.0
    joined = map(str.__add__, words, words[1:])
    return max(_SENSITIVE_WORD_SCORES.get(word, 0.0) for word in (*words, *joined))


class _AssignmentParser:
    """One pass over a text, which remembers the latest value of every name."""

    def __init__(self, text: str):
        self._text = text
        self._assignments: list[Assignment] = []
        self._known: dict[str, Assignment] = {}
        self._at = 0
        self._furthest = 0
        self._label: str | None = None

    def read(self) -> list[Assignment]:
        while target := _TARGET.search(self._text, self._at):
            self._at = target.end()
            if target["unpacked"]:
                self._read_tuple(re.findall(_NAME, target["unpacked"]))
            else:
                self._read_single(target)
        for password in _URL_PASSWORD.finditer(self._text):
            self._assign(Assignment("password"), [password])
        return self._assignments

    def _read_single(self, target: re.Match) -> None:
        adjacent = target["option"] or target["argument"]
        name = adjacent or target["name"] or target["tag"]
        if self._label and name.lower() == "value":
            name = self._label
        assignment = Assignment(name, _ADJACENT_CONFIDENCE if adjacent else 1.0)
        if target["operator"] == "+=" and name in self._known:
            assignment.take_in(self._known[name])
        operands = self._read_value(self._at)
        self._assign(assignment, operands)
        is_label = len(operands) == 1 and name.lower() in ("name", "key")
        self._label = operands[0][operands[0].lastgroup] if is_label else None

        for alias in re.findall(_NAME, target["aliases"] or ""):
            self._known[alias] = self._pass_on(assignment, alias)
        # In "note: password = value", what looks like a type is the name.
        if target["type"]:
            self._pass_on(assignment, target["type"])

    def _read_tuple(self, names: list[str]) -> None:
        """If the values run out, the last name gets the last one, as in a list of declarations."""
        start = self._at
        for name in names:
            operands = self._read_value(start)
            comma = operands and _COMMA.match(self._text, operands[-1].end())
            self._assign(Assignment(name if comma else names[-1]), operands)
            if not comma:
                return
            start = comma.end()

    def _read_value(self, start: int) -> list[re.Match]:
        """The literals and names of a value. The search for targets goes on inside or after it.

        Quotes, blocks and arguments may hold assignments of their own. Those are not followed into
        further blocks or past calls, or nesting would have the same text read again and again.
        """
        is_outermost = start >= self._furthest
        if is_outermost and (block := _BLOCK_SCALAR.match(self._text, start)):
            self._furthest = block.end()
            return [block]
        operands = list(_iter_operands(self._text, start, past_calls=is_outermost))
        if operands:
            self._furthest = max(self._furthest, operands[-1].end())
            if len(operands) > 1 or operands[0]["bare"]:
                self._at = next(
                    (one for one in operands if one["call"]), operands[-1]
                ).end()
        return [operand for operand in operands if not operand["call"]]

    def _assign(self, assignment: Assignment, operands: list[re.Match]) -> None:
        for operand in operands:
            _add_operand(assignment, operand, self._known)
        self._known[assignment.name] = assignment
        self._assignments.append(assignment)

    def _pass_on(self, source: Assignment, name: str) -> Assignment:
        assignment = Assignment(name)
        assignment.take_in(source)
        self._assignments.append(assignment)
        return assignment


def _iter_operands(text: str, at: int, past_calls: bool) -> Iterator[re.Match]:
    gap = _OPENING.match(text, at)
    while gap and (operand := _OPERAND.match(text, gap.end())):
        yield operand
        last = operand
        if operand["call"]:
            last = past_calls and _ARGUMENTS.match(text, operand.end())
        gap = last and _JOINER.match(text, last.end())


def _add_operand(
    assignment: Assignment, operand: re.Match, known: dict[str, Assignment]
) -> None:
    value = operand[operand.lastgroup]
    is_bare = operand.lastgroup == "bare"
    names, own = value.removeprefix("*").split("+"), ""
    if not (is_bare and all(name in known for name in names)):
        names = [
            name
            for found in _INTERPOLATED.findall(value)
            for name in found
            if name in known
        ]
        own = _INTERPOLATED.sub(
            lambda m: "" if (m[1] or m[2]) in known else m[0], value
        )
    for name in names:
        assignment.take_in(known[name])
    # Without quotes, a plain word is a variable or prose.
    if (
        own
        and not _PLACEHOLDER.match(own)
        and not (is_bare and _IDENTIFIER.fullmatch(own))
    ):
        assignment.literals.append(operand.span(operand.lastgroup))
        assignment.length += len(own)
        assignment.bits += _entropy_bits(own)


def _entropy_bits(value: str) -> float:
    """Bits by the frequencies of the value's own characters. Plain words count for less."""
    bits = sum(n * math.log2(len(value) / n) for n in Counter(value).values())
    is_words = all(_IDENTIFIER.fullmatch(word.rstrip(",")) for word in value.split())
    return min(bits, 18.0) if is_words else bits
