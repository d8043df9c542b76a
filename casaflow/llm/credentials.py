"""Secret scan with multipart credential linking.

Some secrets show by themselves: a value assigned to a telling name, an access
key id, a long hexadecimal string.  Others are only worth reporting together:
a user name, a value called ``key`` and a host mean little alone, but side by
side they open a door.  The scan finds both sorts of parts with their places,
then joins the parts of each text whose places lie in one scope, and reports a
weak part only if its complements are there.  A user and password inside a URL
are a complete credential.

All of it is column expressions: a text's parts never leave its row, so there
is no shuffle, whatever the corpus looks like.  Long lists of parts are worked
through in chunks, so the time grows with their number.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VALUE = r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Patterns of parts that are reported wherever they occur, by kind.
STRONG = {
    "assign": "(?i:password|passwd|secret|token|api_?key)" + VALUE,
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]{24,}",
}
# A name may be the last part of a longer one, as in DB_USER or secret_key.
NAME = r"(?<![A-Za-z0-9])"
# Patterns of parts that are reported only beside their complements.  A value
# called api_key is strong already.
WEAK = {
    "identifier": NAME + r"(?i:user(?:name)?|login|client_?id|account_?id)" + VALUE,
    "secret": NAME + r"(?<!(?i:api_))(?i:pwd|pass|key|auth|credentials?)" + VALUE,
    "endpoint": r"\b(?:https?|ftp|ssh|jdbc:[a-z]+|postgres|mysql|mongodb)://[A-Za-z0-9.:@-]+",
}
# Credentials that are complete by themselves.
COMPLETE = {"url": r"(?<=://)[^\s/?#:@]+:[^\s/?#@]+(?=@[A-Za-z0-9\[])"}
PATTERNS = STRONG | WEAK | COMPLETE
# What each kind is to others in a credential.
ROLES = {
    "assign": "secret",
    "hex": "secret",
    "secret": "secret",
    "access": "identifier",
    "identifier": "identifier",
    "endpoint": "endpoint",
}
KINDS = [*PATTERNS]
# Shortest secret value and access key id that count.
VALUE_LENGTH, ACCESS_LENGTH = 6, 20
# Parts are in one scope if at most so many characters lie between them.
SCOPE = 200
MARK = "[secret]"
# Elements of an array that are worked through at once.
CHUNK = 128


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def chunks(items: Column) -> Column:
    """An array cut into arrays of ``CHUNK`` elements."""

    def cut(items: Column) -> Column:
        number = F.greatest(F.ceil(F.size(items) / CHUNK).cast("int"), F.lit(1))
        at = F.sequence(F.lit(0), number - 1)
        return F.transform(at, lambda i: F.slice(items, i * CHUNK + 1, F.lit(CHUNK)))

    return let(items, cut)


def before_each(items: Column, start: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes of ``start`` and all elements before each element.

    A growing list is copied with every step, so this is done first chunk by
    chunk, then within each chunk.  ``add`` must also take its own results as
    its second argument, and ``start`` must change nothing.
    """

    def steps(items: Column, start: Column) -> Column:
        def step(done: Column, item: Column) -> Column:
            return F.struct(
                add(done["last"], item).alias("last"),
                F.array_append(done["all"], done["last"]).alias("all"),
            )

        begin = F.struct(start.alias("last"), F.slice(F.array(start), 1, 0).alias("all"))
        return F.aggregate(items, begin, step, lambda done: done["all"])

    def joined(parts: Column) -> Column:
        totals = F.transform(parts, lambda part: F.aggregate(part, start, add))
        return F.flatten(F.zip_with(parts, steps(totals, start), steps))

    return let(chunks(items), joined)


def places(text: Column, matches: Column, kind: str) -> Column:
    """Spans (start, end, kind) of a pattern's matches, in code points.

    The text between the matches gives their places: the lengths of all that
    comes before add up to the start.
    """
    between = F.slice(F.split(text, PATTERNS[kind], -1), 1, F.size(matches))
    lengths = F.zip_with(between, matches, lambda gap, match: F.length(gap) + F.length(match))

    def span(match: Column, end: Column) -> Column:
        found = F.struct((end - F.length(match)).alias("start"), end.alias("end"), F.lit(kind).alias("kind"))
        return F.when(counts(match, kind), found)

    def placed(lengths: Column) -> Column:
        before = before_each(lengths, F.lit(0), lambda total, length: total + length)
        ends = F.zip_with(before, lengths, lambda total, length: total + length)
        return F.filter(F.zip_with(matches, ends, span), lambda x: x.isNotNull())

    none = F.array().cast("array<struct<start:int,end:int,kind:string>>")
    return F.when(F.size(matches) > 0, let(lengths, placed)).otherwise(none)


def counts(match: Column, kind: str) -> Column:
    """Whether a match is long enough for its kind."""
    if kind == "access":
        return F.length(match) >= ACCESS_LENGTH
    if kind in ("assign", "secret"):
        value = F.regexp_extract(match, PATTERNS[kind], 1)
        return F.length(value) >= VALUE_LENGTH
    return F.lit(True)


def reach(parts: Column, edge: Callable[[Column], Column]) -> Column:
    """For each part the largest ``edge`` of the secrets and of the identifiers
    before it in ``parts``, null where there is none."""
    roles = ("secret", "identifier")

    def own(part: Column) -> Column:
        kinds = {role: [k for k in KINDS if ROLES.get(k) == role] for role in roles}
        return F.struct(*[F.when(part["kind"].isin(kinds[r]), edge(part)).alias(r) for r in roles])

    def larger(a: Column, b: Column) -> Column:
        return F.struct(*[F.greatest(a[role], b[role]).alias(role) for role in roles])

    nothing = F.struct(*[F.lit(None).cast("int").alias(role) for role in roles])
    return before_each(F.transform(parts, own), nothing, larger)


def reported(parts: Column) -> Column:
    """The parts, sorted by place, that are strong or have their complements:
    an identifier needs a secret, a secret an identifier, an endpoint both.

    Of the parts that start earlier the one that ends last is nearest, of the
    later ones the one that starts first.
    """
    before = reach(parts, lambda p: p["end"])
    after = F.reverse(reach(F.reverse(parts), lambda p: -p["start"]))
    sides = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))

    def keep(part: Column, side: Column) -> Column:
        def near(role: str) -> Column:
            ahead = side["before"][role] >= part["start"] - SCOPE
            behind = -side["after"][role] <= part["end"] + SCOPE
            return F.coalesce(ahead, F.lit(False)) | F.coalesce(behind, F.lit(False))

        linked = (
            F.when(part["kind"] == "identifier", near("secret"))
            .when(part["kind"] == "secret", near("identifier"))
            .otherwise(near("secret") & near("identifier"))
        )
        return F.when(part["kind"].isin([*STRONG, *COMPLETE]) | linked, part)

    return F.filter(F.zip_with(parts, sides, keep), lambda x: x.isNotNull())


def by_place(spans: Column) -> Column:
    """Spans sorted by start, then by kind in the order of ``KINDS``."""
    rank = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    keyed = F.transform(
        spans,
        lambda s: F.struct(
            s["start"].alias("start"),
            F.element_at(rank, s["kind"]).alias("rank"),
            s["end"].alias("end"),
            s["kind"].alias("kind"),
        ),
    )
    return F.transform(
        F.array_sort(keyed),
        lambda s: F.struct(s["start"], s["end"], s["kind"]),
    )


def find_secrets(
    docs: DataFrame, text_col: str = "text", spans_col: str = "secret_spans"
) -> DataFrame:
    """``docs`` with ``spans_col``: an array of (start, end, kind).

    Places are in code points, the end exclusive.  A null text counts as
    empty and has no spans.  Repeated rows are scanned each for itself.  An
    input column of this name is replaced.
    """
    names = {k: f"matches_of_{k}_" for k in KINDS}
    text = F.coalesce(F.col(text_col), F.lit(""))
    matched = docs.drop(spans_col).withColumns(
        {names[k]: F.regexp_extract_all(text, F.lit(PATTERNS[k]), F.lit(0)) for k in KINDS}
    )
    placed = matched.withColumn(
        spans_col, F.concat(*[places(text, F.col(names[k]), k) for k in KINDS])
    ).drop(*names.values())
    some = F.size(spans_col) > 0
    ordered = placed.withColumn(
        spans_col,
        F.when(some, by_place(F.col(spans_col))).otherwise(F.col(spans_col)),
    )
    return ordered.withColumn(
        spans_col,
        F.when(some, reported(F.col(spans_col))).otherwise(F.col(spans_col)),
    )


def redacted(text: Column, spans: Column) -> Column:
    """The text with a mark in place of each span; spans may overlap."""

    def cut(ends: Column) -> Column:
        """Each span with the end of all before it, from where plain text runs."""
        return F.zip_with(
            spans,
            ends,
            lambda span, at: F.struct(
                at.alias("at"), F.greatest(span["start"], at).alias("start"), span["end"].alias("end")
            ),
        )

    def chunk_text(part: Column) -> Column:
        """The new text of some spans, cut from the piece of text they lie in."""
        first = part[0]["at"]
        piece = F.substring(text, first + 1, F.element_at(part, -1)["start"] - first)

        def parts(piece: Column) -> Column:
            return F.transform(
                part,
                lambda x: F.concat(
                    F.substring(piece, x["at"] - first + 1, x["start"] - x["at"]),
                    F.when(x["end"] > x["at"], F.lit(MARK)).otherwise(""),
                ),
            )

        return F.array_join(let(piece, parts), "")

    ends = before_each(F.transform(spans, lambda s: s["end"]), F.lit(0), lambda a, b: F.greatest(a, b))
    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    new = let(ends, lambda ends: F.array_join(F.transform(chunks(cut(ends)), chunk_text), ""))
    rest = F.substring(text, last + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(new, rest)).otherwise(text)
