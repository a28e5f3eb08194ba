"""What changed between the stored versions of documents, value by value."""

from __future__ import annotations

import json
from decimal import MAX_EMAX, MAX_PREC, MIN_EMIN, Context, Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelight.sources.document_store import is_json_object

_EXACT = Context(prec=MAX_PREC, Emax=MAX_EMAX, Emin=MIN_EMIN)


def _number(text: str) -> str:
    """The same text for equal numbers: 1, 1.0 and 10e-1 give 1."""
    value = Decimal(text)
    if not value:
        return "0"
    value = value.normalize(_EXACT)
    return format(value, "f") if -20 < value.adjusted() < 20 else str(value)


class _Number(str):
    """A number's text, told from a string."""


def json_values(body: str) -> dict[str, str]:
    """JSON text of every string, number, boolean, null, empty object and empty array, by its JSON Pointer."""
    number = lambda text: _Number(_number(text))
    values, open_nodes = {}, [("", json.loads(body, parse_int=number, parse_float=number))]
    while open_nodes:
        path, node = open_nodes.pop()
        if node and isinstance(node, dict):
            escaped = ((name.replace("~", "~0").replace("/", "~1"), value) for name, value in node.items())
            open_nodes += [(f"{path}/{name}", value) for name, value in escaped]
        elif node and isinstance(node, list):
            open_nodes += [(f"{path}/{at}", value) for at, value in enumerate(node)]
        else:
            # Half a surrogate pair is valid in JSON, but can't be stored in a path.
            values[path.encode("utf-8", "backslashreplace").decode()] = str(node) if isinstance(node, _Number) else json.dumps(node)
    return values


def document_changes(docs: DataFrame) -> DataFrame:
    """One row per version of a document and ``path`` whose value differs from the version before.

    ``docs`` holds ``doc_key``, ``written_at`` and ``body``.  Bodies that
    aren't one valid JSON object are skipped; rows of equal key and time are
    copies.  ``change`` is ``added``, ``removed`` or ``changed``;
    ``old_value`` and ``new_value`` are JSON text, null where absent.
    """
    versions = docs.where(is_json_object("body")).groupBy("doc_key", "written_at").agg(F.max("body").alias("body"))
    in_time = Window.partitionBy("doc_key").orderBy("written_at")
    # Each version's values are the new ones of its own row and the old ones of the next version's.
    role = lambda at, is_new: F.struct(at.alias("written_at"), F.lit(is_new).alias("is_new"))
    following = F.lead(F.struct("written_at")).over(in_time)
    versions = versions.select("doc_key", "body", F.array_compact(F.array(
        F.when(F.row_number().over(in_time) > 1, role(F.col("written_at"), True)),
        F.when(following.isNotNull(), role(following.written_at, False)))).alias("roles"))
    read = F.udf(json_values, "map<string,string>", useArrow=True)
    values = versions.where(F.size("roles") > 0).select("doc_key", "roles", F.explode(read("body")).alias("path", "value"))
    sides = values.select("doc_key", "path", "value", F.inline("roles"))
    old, new = F.col("old_value"), F.col("new_value")
    compared = sides.groupBy("doc_key", "written_at", "path").agg(
        F.max(F.when(~F.col("is_new"), F.col("value"))).alias("old_value"), F.max(F.when(F.col("is_new"), F.col("value"))).alias("new_value"))
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return compared.where(~old.eqNullSafe(new)).select("doc_key", "written_at", "path", change.alias("change"), "old_value", "new_value")
