"""Column expressions for strict JSON handling on top of Spark's VARIANT type.

``try_parse_json`` rejects NaN, Infinity and repeated keys, but silently
ignores text that follows the first document (``{"a":1} x`` parses). The
strict parser wraps the text as ``[<text>,<xxhash64(text)>]`` and keeps the
result only when the array has exactly two elements and the second one is the
text's own hash: any trailing text either breaks the parse or shifts the
hash out of place. Everything stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_LITERAL = r"^-?[0-9]+$"
# VARIANT types shared by integers beyond 64 bits and numbers written with a fraction or exponent.
WHOLE_NUMBER = r"^(DECIMAL\([0-9]+,0\)|DOUBLE)$"

def strict_json_parts(text: Column) -> tuple[Column, Column]:
    """The two halves of ``strict_json``: the parsed wrapper and the digest.

    Jobs that parse many rows select these as columns first and finish with
    ``strict_json_from_parts`` in a later projection, so each is computed once.
    """
    digest = F.xxhash64(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), digest.cast("string"), F.lit("]")))
    return wrapped, digest


def is_one_document(wrapped: Column, digest: Column) -> Column:
    """Whether the parsed wrapper holds the document and its digest, and nothing else."""
    return (F.try_variant_get(wrapped, "$[1]", "bigint") == digest) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()


def strict_json_from_parts(wrapped: Column, digest: Column) -> Column:
    return F.when(is_one_document(wrapped, digest), F.try_variant_get(wrapped, "$[0]", "variant"))


def members_from_parts(wrapped: Column, digest: Column, path: str, names: list[str]) -> Column:
    """The named members of the object at ``path`` of a strict document, as a struct of VARIANTs.

    They are what ``member`` gives for each, but the document is searched once and never copied.
    """
    fields = ", ".join(f"{name}: variant" for name in names)
    return F.when(is_one_document(wrapped, digest), F.try_variant_get(wrapped, f"$[0]{path}", f"struct<{fields}>"))


def strict_json(text: Column | str) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON document, else null.

    White space around the document is allowed; empty text, truncated text,
    trailing text, NaN, Infinity and repeated object keys give null.
    """
    text = F.col(text) if isinstance(text, str) else text
    return strict_json_from_parts(*strict_json_parts(text))


def member(doc: Column, path: str) -> Column:
    """Sub-document at a JSON path as VARIANT.

    SQL null when the path is absent; a variant null (see ``is_json_null``)
    when the member is present and holds JSON null.
    """
    return F.try_variant_get(doc, path, "variant")


def is_json_null(v: Column) -> Column:
    return F.is_variant_null(v)


def as_text(v: Column) -> Column:
    """Text of a JSON value: strings verbatim, other values as JSON text,
    JSON null as SQL null."""
    return F.when(is_json_null(v), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.try_variant_get(v, "$", "string"), F.to_json(v))
    )


def member_text(v: Column, text: Column, path: str) -> Column:
    """``as_text`` of the member ``v`` at ``path`` of the JSON ``text``, which
    also tells ``7.0`` from ``7`` and keeps integers of any size.

    The text is read again only for the numbers whose VARIANT leaves this open.
    """
    t = F.schema_of_variant(v)
    literal = F.get_json_object(text, path)
    return (
        F.when(t == "STRING", F.try_variant_get(v, "$", "string"))
        .when(t == "DOUBLE", literal)
        .when(t.rlike(WHOLE_NUMBER), F.when(literal.rlike(INTEGER_LITERAL), literal).otherwise(F.concat(F.to_json(v), F.lit(".0"))))
        .otherwise(as_text(v))
    )
