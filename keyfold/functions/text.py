"""Text cleaning."""

from keyfold.functions.sql import any_of, literal

# Code points with the Unicode White_Space property. Spark's built-in trim removes only plain spaces.
_WHITESPACE_CODE_POINTS = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITESPACE = "".join(map(chr, _WHITESPACE_CODE_POINTS))


def strip(text: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({text}, {literal(WHITESPACE)})"


def strip_each(array_expr: str, max_elements: int) -> str:
    """Trim each string in an array of up to ``max_elements`` elements.

    Skips trimming in the common case where all strings start and end with visible ASCII characters.
    """
    elements = [f"get({array_expr}, {index})" for index in range(max_elements)]
    boundary_exprs = [
        *elements,
        *(
            f"CAST(substring(CAST({element} AS binary), -1) AS string)"
            for element in elements
        ),
    ]
    may_need_trim = any_of(f"{expr} NOT BETWEEN '!' AND '~'" for expr in boundary_exprs)
    return f"IF({may_need_trim}, transform({array_expr}, _padded -> {strip('_padded')}), {array_expr})"


def is_blank(text: str) -> str:
    """Check whether a string is null, empty or whitespace-only. Never returns null."""
    return f"(coalesce({strip(text)}, '') = '')"
