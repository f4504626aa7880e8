"""License expressions such as ``(MIT OR Apache-2.0) AND GPL-2.0-only WITH Classpath-exception-2.0``.

The shunting-yard algorithm turns one into postfix order, and a stack evaluates that to the terms
under which the text may be used: ``OR`` offers the freer side, ``AND`` imposes the stricter, and
``WITH`` a linking exception softens a copyleft. Neither step recurses, so nesting has no limit.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum


class LicenseTerms(IntEnum):
    """License categories, ordered from most restrictive to most permissive."""

    RESERVED = 0
    UNKNOWN = 1
    RESTRICTED = 2
    COPYLEFT = 3
    WEAK_COPYLEFT = 4
    PERMISSIVE = 5
    PUBLIC_DOMAIN = 6


# License families, keyed by SPDX identifier prefix.
FAMILIES = {
    "reserved": LicenseTerms.RESERVED,
    **dict.fromkeys(("cc-by-nc", "cc-by-nd", "busl", "sspl"), LicenseTerms.RESTRICTED),
    **dict.fromkeys(
        ("gpl", "agpl", "gfdl", "eupl", "odbl", "cc-by-sa"), LicenseTerms.COPYLEFT
    ),
    **dict.fromkeys(("lgpl", "mpl", "epl", "cddl"), LicenseTerms.WEAK_COPYLEFT),
    **dict.fromkeys(
        ("mit", "apache", "bsd", "isc", "zlib", "bsl", "cc-by"), LicenseTerms.PERMISSIVE
    ),
    **dict.fromkeys(
        ("cc0", "unlicense", "0bsd", "public-domain"), LicenseTerms.PUBLIC_DOMAIN
    ),
}
# Prefixes of the SPDX exceptions that allow other works to link to copyleft code.
_LINKING_EXCEPTIONS = (
    "classpath-",
    "gcc-",
    "llvm-",
    "font-",
    "bison-",
    "autoconf-",
    "linux-syscall-",
)

_PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}
_TOKEN_PATTERN = re.compile(
    r"[ \t]*([()]|[A-Za-z0-9](?:[A-Za-z0-9.:-]*[A-Za-z0-9])?\+?)"
)
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(FAMILIES, key=len, reverse=True))})(?![a-uw-z])"
)


class MalformedExpressionError(ValueError):
    """Raised when an operand, operator or parenthesis is missing or misplaced."""


def get_license_family(identifier: str) -> str:
    """Return the family of a license identifier, or ``other`` if it is not recognized."""
    match = _FAMILY_PATTERN.match(identifier.lower())
    return match[1] if match else "other"


def tokenize_expression(text: str, position: int = 0) -> Iterator[str]:
    """Yield the tokens of the expression starting at ``position``, stopping at the end of the line or at trailing prose."""
    expects_operand, depth = True, 0
    while match := _TOKEN_PATTERN.match(text, position):
        token = match[1].upper() if match[1].upper() in _PRECEDENCE else match[1]
        if (
            not expects_operand
            and token not in _PRECEDENCE
            and not (token == ")" and depth)
        ):
            return
        yield token
        depth += (token == "(") - (token == ")")
        expects_operand = token in _PRECEDENCE or token == "("
        position = match.end()


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order. ``WITH`` has the highest precedence, then ``AND``, then ``OR``."""
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token in _PRECEDENCE or token == ")"):
            raise MalformedExpressionError(f"unexpected {token!r}")
        if token == "(":
            operator_stack.append(token)
        elif expects_operand:
            output.append(token)
        else:
            while (
                operator_stack
                and operator_stack[-1] != "("
                and _PRECEDENCE[operator_stack[-1]] >= _PRECEDENCE.get(token, 0)
            ):
                output.append(operator_stack.pop())
            if token != ")":
                operator_stack.append(token)
            elif operator_stack:
                operator_stack.pop()
            else:
                raise MalformedExpressionError("a bracket closes that was not opened")
        expects_operand = token in _PRECEDENCE or token == "("
    if expects_operand or "(" in operator_stack:
        raise MalformedExpressionError("the expression ends too early")
    return output + operator_stack[::-1]


def evaluate(tokens: Iterable[str]) -> LicenseTerms:
    """Return the most permissive terms that the expression allows."""
    stack: list[str | LicenseTerms] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "WITH":
            stack.append(
                (max if token == "OR" else min)(
                    _resolve_terms(left), _resolve_terms(right)
                )
            )
        elif isinstance(left, LicenseTerms) or isinstance(right, LicenseTerms):
            raise MalformedExpressionError("WITH joins one license and one exception")
        else:
            weakens_copyleft = _resolve_terms(
                left
            ) == LicenseTerms.COPYLEFT and right.lower().startswith(_LINKING_EXCEPTIONS)
            stack.append(
                LicenseTerms.WEAK_COPYLEFT if weakens_copyleft else _resolve_terms(left)
            )
    return _resolve_terms(stack.pop())


def families_in(tokens: list[str]) -> set[str]:
    """Return the license families in an expression, ignoring ``WITH`` exceptions."""
    return {
        get_license_family(token)
        for previous_token, token in zip(["", *tokens], tokens, strict=False)
        if token not in (*_PRECEDENCE, "(", ")") and previous_token != "WITH"
    }


def _resolve_terms(operand: str | LicenseTerms) -> LicenseTerms:
    return (
        operand
        if isinstance(operand, LicenseTerms)
        else FAMILIES.get(get_license_family(operand), LicenseTerms.UNKNOWN)
    )
