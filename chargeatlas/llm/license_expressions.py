"""SPDX licence expressions, such as ``MIT OR (GPL-2.0-only WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Sequence

# Categories of licence terms, ordered from least to most restrictive.
TERMS = (
    "public-domain",
    "permissive",
    "weak-copyleft",
    "copyleft",
    "restricted",
    "unknown",
    "proprietary",
)
UNKNOWN = "unknown"

# Maps each licence family to its terms. Family labels are prefixes of SPDX identifiers.
FAMILIES = {
    "cc0": "public-domain",
    "unlicense": "public-domain",
    "0bsd": "permissive",
    "apache": "permissive",
    "bsd": "permissive",
    "bsl": "permissive",
    "cc-by": "permissive",
    "isc": "permissive",
    "mit": "permissive",
    "zlib": "permissive",
    "cddl": "weak-copyleft",
    "epl": "weak-copyleft",
    "lgpl": "weak-copyleft",
    "mpl": "weak-copyleft",
    "agpl": "copyleft",
    "cc-by-sa": "copyleft",
    "eupl": "copyleft",
    "gfdl": "copyleft",
    "gpl": "copyleft",
    "busl": "restricted",
    "cc-by-nc": "restricted",
    "cc-by-nd": "restricted",
    UNKNOWN: UNKNOWN,
    "proprietary": "proprietary",
}

# Identifier prefixes of the exceptions that allow linking with copyleft code.
_LINKING_EXCEPTIONS = ("classpath-", "gcc-", "linux-syscall-", "llvm-")

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*+([()]|[A-Za-z0-9]++(?:[.:-][A-Za-z0-9]++)*+\+?)")


def get_license_family(identifier: str) -> str:
    """Return the most specific family label matching a lower-case licence identifier."""
    families = [
        family for family in FAMILIES if f"{identifier}-".startswith(f"{family}-")
    ]
    return max(families, key=len, default=UNKNOWN)


def to_postfix(text: str, start: int = 0) -> list[str] | None:
    """Parse the expression at ``start`` into lower-case postfix tokens (shunting-yard algorithm).

    WITH has the highest precedence and OR the lowest. Parsing stops at the end of the line or at
    the first token that cannot extend a complete expression. Returns None if it is malformed.
    """
    output = []
    operators = []
    depth = 0
    expects_operand = True
    while match := _TOKEN.match(text, start):
        token, start = match[1].lower(), match.end()
        if expects_operand:
            if (
                token in _PRECEDENCE
                or token == ")"
                or (token == "(" and operators[-1:] == ["with"])
            ):
                return None
            expects_operand = token == "("
            depth += expects_operand
            (operators if expects_operand else output).append(token)
        elif token in _PRECEDENCE:
            while operators and _PRECEDENCE.get(operators[-1], 0) >= _PRECEDENCE[token]:
                output.append(operators.pop())
            operators.append(token)
            expects_operand = True
        elif token == ")" and depth:
            output.extend(iter(operators.pop, "("))
            depth -= 1
        else:
            break
    return None if expects_operand or depth else output + operators[::-1]


def evaluate(postfix: Sequence[str]) -> tuple[str, set[str]]:
    """Return the least restrictive terms that satisfy an expression, and its licence families.

    OR takes the less restrictive operand and AND the more restrictive one. WITH a linking
    exception reduces copyleft to weak copyleft.
    """
    stack, families = [], set()
    for token, next_token in zip(postfix, [*postfix[1:], None], strict=True):
        if token in ("and", "or"):
            combine = max if token == "and" else min
            stack.append(combine(stack.pop(), stack.pop(), key=TERMS.index))
        elif next_token == "with":
            if stack[-1] == "copyleft" and token.startswith(_LINKING_EXCEPTIONS):
                stack[-1] = "weak-copyleft"
        elif token != "with":
            families.add(family := get_license_family(token.removesuffix("+")))
            stack.append(FAMILIES[family])
    return stack.pop(), families
