"""Text expressions used by mail triage, ticket notices and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reply and forward markers removed from subjects, in the order they are removed.
SUBJECT_PREFIXES = ("FW: ", "FW:", "RE: ", "RE:")

# Lower-case sign-off that ends the scored part of a mail body.
SIGN_OFF_LOWER = "с уважением"
# Sign-offs cut from relayed comments: lower-case first, then capitalised.
SIGN_OFFS = ("с уважением", "С уважением")

# Prefix of a comment relayed from a customer's mail.
RELAY_PREFIX = "Пользователь пишет: #S"
# Tag that marks relayed comment text.
RELAY_TAG = "#S"
# The service account that posts relayed comments, and what its prefix becomes.
RELAY_ACCOUNT_PREFIX = "Служебная учётка: Пользователь пишет"
RELAY_PREFIX_PLAIN = "Пользователь пишет"


def resolve_sender(sender_type: Column, sender_smtp: Column,
                   sender_address: Column) -> Column:
    """Directory senders (type ``EX``) use their resolved SMTP address."""
    return F.when(sender_type == "EX", sender_smtp).otherwise(sender_address)


def normalize_subject(subject: Column, passes: int = 1) -> Column:
    """Remove every reply/forward prefix, case-sensitively, ``passes`` times."""
    out = subject
    for _ in range(passes):
        for prefix in SUBJECT_PREFIXES:
            out = F.replace(out, F.lit(prefix), F.lit(""))
    return out


def strip_signature(text: Column, markers=(SIGN_OFF_LOWER,)) -> Column:
    """Text before the first occurrence of each marker, applied in order."""
    out = text
    for marker in markers:
        out = F.substring_index(out, marker, 1)
    return out


def tokenize(body: Column) -> Column:
    """Scoring tokens of a mail body.

    Lower-case, keep the text before the first sign-off, delete ``_x000d_``
    artefacts, split at every single space (empty tokens kept), then delete
    newlines, periods and commas inside each token.  NULL for a NULL body.
    """
    text = strip_signature(F.lower(body))
    text = F.replace(text, F.lit("_x000d_"), F.lit(""))
    tokens = F.split(text, " ", -1)
    return F.transform(tokens, lambda t: F.translate(t, "\n.,", ""))


def strip_markup(text: Column) -> Column:
    """Delete the tracker's attachment markup characters ``[ ] ! ^``."""
    return F.translate(text, "[]!^", "")


def relay_comment(body: Column) -> Column:
    """Comment text posted for a reply mail: relay prefix plus the body up to
    its sign-off.  A NULL body gives the bare prefix."""
    cut = strip_signature(body, SIGN_OFFS)
    return F.concat(F.lit(RELAY_PREFIX), F.coalesce(cut, F.lit("")))


def comment_digest(comments: Column, relay_account_prefix: str = RELAY_ACCOUNT_PREFIX,
                   tag: str = RELAY_TAG) -> Column:
    """Digest of tagged comments: ``author: body`` lines in posting order.

    NULL authors are written ``None``; the relay account's name prefix is
    dropped; an empty string when no comment carries the tag.
    """
    tagged = F.filter(comments, lambda c: c["body"].contains(tag))
    lines = F.transform(tagged, lambda c: F.concat(
        F.coalesce(c["author"], F.lit("None")), F.lit(": "),
        F.coalesce(c["body"], F.lit("None")), F.lit("\n")))
    digest = F.array_join(lines, "")
    return F.coalesce(F.replace(digest, F.lit(relay_account_prefix),
                                F.lit(RELAY_PREFIX_PLAIN)), F.lit(""))


def render_record(fields: list[tuple[str, Column]], drop: str = RELAY_TAG) -> Column:
    """One ``name: value`` line per field, ``drop`` removed from values,
    NULL written ``None``, dates as ``yyyy-MM-dd``."""
    parts = []
    for name, value in fields:
        text = F.replace(value.cast("string"), F.lit(drop), F.lit(""))
        parts += [F.lit(f"{name}: "), F.coalesce(text, F.lit("None")), F.lit("\n")]
    return F.concat(*parts)


def spell_digits(text: Column, words: list[str], suffix: str = "") -> Column:
    """Replace each decimal digit of ``text`` by ``words[d]`` and a space,
    keep other characters, and append ``suffix``."""
    if len(words) != 10:
        raise ValueError("spell_digits needs one word per digit 0-9")
    mapping = F.create_map(*[x for d, w in enumerate(words)
                             for x in (F.lit(str(d)), F.lit(w + " "))])
    chars = F.split(text, "", -1)
    spelled = F.transform(chars, lambda ch: F.coalesce(F.try_element_at(mapping, ch), ch))
    return F.concat(F.array_join(spelled, ""), F.lit(suffix))


def double_text(value: Column) -> Column:
    """A double with the fewest digits that read back the same value: plain
    with at least one digit after the point, or with an exponent below 0.0001
    and from 10^16 on (``10000000.0``, ``5e-05``)."""
    rounded = [F.format_string(f"%.{digits}e", value) for digits in (14, 15, 16)]
    shortest = F.coalesce(*[F.when(text.try_cast("double") == value, text) for text in rounded[:2]], rounded[2])
    power = F.substring_index(shortest, "e", -1).try_cast("int")
    plain = F.regexp_replace(shortest.try_cast("decimal(38,21)").cast("string"), r"(\.\d+?)0*$", "$1")
    return F.when(value.isNull(), F.lit(None)).when((power >= -4) & (power < 16), plain).otherwise(
        F.regexp_replace(shortest, r"\.?0*e", "e"))


def last_nonblank_line(text: Column) -> Column:
    """The last line that is not empty after trimming spaces, trimmed."""
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.trim(line) != "")
    return F.trim(F.try_element_at(lines, F.lit(-1)))


def content_digest(*cols: Column) -> Column:
    """Deterministic SHA-256 id of a row's content (equal for equal content)."""
    return F.sha2(F.to_json(F.struct(*cols)), 256)
