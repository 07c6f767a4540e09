"""String predicates and transformations with strict ASCII, case and whitespace handling."""

from string import ascii_lowercase, ascii_uppercase

from tableproof.functions.expressions import first_match, is_one_of, literal

# Whitespace treated as padding: space, tab, line feed, carriage return and non-breaking space.
PADDING_CHARS = (" ", "\t", "\n", "\r", "\u00a0")

# Common placeholders for missing values, in lowercase.
PLACEHOLDERS = ("n/a", "none", "null", "<null>", "unknown", "-")

MAX_EMAIL_LENGTH = 254


def lower_ascii(text: str) -> str:
    """Lowercase A-Z only. `lower` is faster, but maps some Unicode look-alikes to ASCII."""
    translated = f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if({has_non_ascii(text)}, {translated}, lower({text}))"


def upper_ascii(text: str) -> str:
    """Uppercase a-z only."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def matches(text: str, pattern: str) -> str:
    """Test whether the regex matches anywhere in the text."""
    return f"({text} RLIKE {literal(pattern)})"


def matches_whole(text: str, pattern: str) -> str:
    """Test for a full regex match. Unlike `$`, this does not ignore a trailing newline."""
    return matches(text, rf"\A(?:{pattern})\z")


def has_non_ascii(text: str) -> str:
    """Test for code points above 127, which take more than one byte in UTF-8."""
    return f"(octet_length({text}) > length({text}))"


def is_padded(text: str) -> str:
    """Test for leading or trailing whitespace."""
    first = f"left({text}, 1)"
    last = f"right({text}, 1)"
    return f"({is_one_of(first, PADDING_CHARS)} OR {is_one_of(last, PADDING_CHARS)})"


def is_placeholder(text: str) -> str:
    """Test for a missing-value placeholder, ignoring case and surrounding spaces."""
    trimmed = f"trim({text})"
    length_check = f"octet_length({trimmed}) <= {max(map(len, PLACEHOLDERS))}"
    return f"({length_check} AND {is_one_of(lower_ascii(trimmed), PLACEHOLDERS)})"


def shape(text: str) -> str:
    """Collapse each run of a-z to `a`, A-Z to `A` and digits to `9`."""
    for pattern, symbol in (("[a-z]+", "a"), ("[A-Z]+", "A"), ("[0-9]+", "9")):
        text = f"regexp_replace({text}, '{pattern}', '{symbol}')"
    return text


def email_error_reason(email: str) -> str:
    """Return the first validation error for an email address, or null if it is well formed."""
    local_part = f"substring_index({email}, '@', 1)"
    domain = f"substring_index({email}, '@', -1)"

    def has_empty_label(part: str) -> str:
        return f"contains(concat('.', {part}, '.'), '..')"

    return first_match(
        {
            "missing": f"{email} IS NULL OR {email} = ''",
            "too_long": f"length({email}) > {MAX_EMAIL_LENGTH}",
            "bad_character": matches(email, r"[^A-Za-z0-9@._+-]"),
            "at_count": f"length({email}) - length(replace({email}, '@')) <> 1",
            "bad_local": has_empty_label(local_part),
            "bad_domain": f"NOT contains({domain}, '.') OR {has_empty_label(domain)}",
        }
    )
